WITH priced_facts AS (SELECT *, product_name AS product FROM {{load_csv_files}})
SELECT product AS product_name, date_first_sold, total_units_sold, total_sales, total_profit, lifecycle_stage,
    avg_unit_price, avg_unit_cost
FROM {{product_measures}}
