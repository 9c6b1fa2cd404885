SELECT product_name, date_first_sold, total_units_sold, total_sales, total_profit, lifecycle_stage,
    avg_unit_price, avg_unit_cost
FROM {{refresh_product_analytics}} JOIN dim_product USING (product_id)
