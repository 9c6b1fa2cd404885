WITH priced_facts AS (SELECT *, product_id AS product FROM {{all_facts}} JOIN dim_product USING (product_id))
SELECT product AS product_id, * EXCLUDE (product)
FROM {{product_measures}}
JOIN (SELECT product, count(inserted_at) AS new_facts FROM priced_facts GROUP BY product) USING (product)
