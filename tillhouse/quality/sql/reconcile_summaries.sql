WITH market_facts AS (
    SELECT *, NULL AS snapshot_date,
        dim_product.product_id IS NOT NULL AND dim_location.location_id IS NOT NULL AS is_matched
    FROM {{all_facts}} LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_location USING (location_id)
), s AS (
    SELECT 'product_analytics' AS output_name, * FROM {{refresh_product_analytics}}
    UNION ALL BY NAME SELECT 'market_performance' AS output_name, * FROM {{refresh_market_performance}}
    UNION ALL BY NAME SELECT 'daily_sales' AS output_name, * FROM {{update_known_daily_sales}}
), e AS (
    SELECT 'product_analytics' AS output_name, * FROM {{merge_product_analytics}}
    UNION ALL BY NAME SELECT 'market_performance' AS output_name, * FROM {{market_measures}}
    UNION ALL BY NAME SELECT 'daily_sales' AS output_name, * FROM {{merge_daily_sales}}
)
SELECT coalesce(s.output_name, e.output_name) AS output_name, coalesce(s.product_id, e.product_id) AS product_id,
    coalesce(s.region, e.region) AS region, coalesce(s.sale_date, e.sale_date) AS sale_date,
    CASE WHEN s.output_name IS NULL THEN 'missing' WHEN e.output_name IS NULL THEN 'surplus' ELSE 'differs' END
        AS problem,
    CASE WHEN problem = 'differs' THEN concat_ws(',',
        if(s.avg_margin_per_unit IS DISTINCT FROM e.avg_margin_per_unit, 'avg_margin_per_unit', NULL),
        if(s.avg_sales_per_unit IS DISTINCT FROM e.avg_sales_per_unit, 'avg_sales_per_unit', NULL),
        if(s.avg_unit_cost IS DISTINCT FROM e.avg_unit_cost, 'avg_unit_cost', NULL),
        if(s.avg_unit_price IS DISTINCT FROM e.avg_unit_price, 'avg_unit_price', NULL),
        if(s.date_first_sold IS DISTINCT FROM e.date_first_sold, 'date_first_sold', NULL),
        if(s.lifecycle_stage IS DISTINCT FROM e.lifecycle_stage, 'lifecycle_stage', NULL),
        if(s.market_share IS DISTINCT FROM e.market_share, 'market_share', NULL),
        if(s.total_daily_sales IS DISTINCT FROM e.total_daily_sales, 'total_daily_sales', NULL),
        if(s.total_profit IS DISTINCT FROM e.total_profit, 'total_profit', NULL),
        if(s.total_sales IS DISTINCT FROM e.total_sales, 'total_sales', NULL),
        if(s.total_units_sold IS DISTINCT FROM e.total_units_sold, 'total_units_sold', NULL))
    END AS wrong_columns,
    coalesce(s.total_sales, s.total_daily_sales) AS stored_sales,
    coalesce(e.total_sales, e.total_daily_sales) AS expected_sales
FROM s FULL JOIN e ON s.output_name = e.output_name AND s.product_id IS NOT DISTINCT FROM e.product_id
    AND s.region IS NOT DISTINCT FROM e.region AND s.sale_date IS NOT DISTINCT FROM e.sale_date
WHERE wrong_columns IS DISTINCT FROM ''
