WITH market_facts AS (
    SELECT *, NULL AS snapshot_date,
        dim_product.product_id IS NOT NULL AND dim_location.location_id IS NOT NULL AS is_matched
    FROM sales_transaction LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_location USING (location_id)
)
SELECT * EXCLUDE (snapshot_date) FROM {{market_measures}}
