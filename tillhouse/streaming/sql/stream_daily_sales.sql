SELECT * FROM {{merge_daily_sales}}
