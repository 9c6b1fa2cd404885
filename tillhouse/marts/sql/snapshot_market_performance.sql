WITH market_facts AS (
    SELECT *, dim_product.product_id IS NOT NULL AND dim_location.location_id IS NOT NULL AS is_matched
    FROM {{all_facts}}
    JOIN (SELECT DISTINCT inserted_at::DATE AS snapshot_date FROM transaction_inserts)
        ON inserted_at IS NULL OR inserted_at::DATE <= snapshot_date
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_location USING (location_id)
)
SELECT * FROM {{market_measures}}
