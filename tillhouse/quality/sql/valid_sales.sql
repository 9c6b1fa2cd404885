-- The feed's valid rows, typed.
SELECT * EXCLUDE (is_valid) FROM {{clean_sales_feed}} WHERE is_valid
