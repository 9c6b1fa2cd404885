WITH totals AS (
    SELECT sales_method, region, state, product_name, sum(total_sales) AS sales, sum(units_sold) AS units
    FROM {{named_facts}} JOIN dim_location USING (location_id)
    WHERE sales_method || region || state IS NOT NULL AND total_sales IS NOT NULL
    GROUP BY ALL
)
SELECT sales_method, region, state,
    (row_number() OVER (PARTITION BY sales_method, region, state ORDER BY sales DESC, product_name))::INTEGER
        AS sales_rank,
    product_name, sales::DECIMAL(18, 2) AS total_sales, units::BIGINT AS total_units_sold
FROM totals
QUALIFY sales_rank <= 10
