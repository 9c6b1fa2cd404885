WITH repriced AS (SELECT * FROM {{upsert_products}} WHERE outcome <> 'inserted'), facts AS {{all_facts}},
priced_facts AS (SELECT *, product_id AS product FROM facts JOIN repriced USING (product_id)), market_facts AS (
    SELECT *, NULL AS snapshot_date, outcome IS NOT NULL AND dim_location.location_id IS NOT NULL AS is_matched
    FROM facts LEFT JOIN repriced USING (product_id) LEFT JOIN dim_location USING (location_id)
)
SELECT 'product_lifecycle_profitability' AS view_name, product_name, NULL::VARCHAR AS region, mart.* EXCLUDE (product)
FROM (
    SELECT product, date_first_sold, total_units_sold, total_sales, total_profit, lifecycle_stage, avg_unit_price,
        avg_unit_cost
    FROM {{product_measures}}
) AS mart JOIN repriced ON product = product_id
UNION ALL BY NAME
SELECT 'market_penetration' AS view_name, * EXCLUDE (snapshot_date) FROM {{market_measures}}
