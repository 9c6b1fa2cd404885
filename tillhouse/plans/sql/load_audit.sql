WITH offered AS (SELECT *, 'feed' AS load_name FROM {{valid_sales}}), to_load AS {{default_sample}},
deduplicated AS (
    SELECT * FROM offered
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY sales_method, region, state, product_name)
)
SELECT 'read' AS stage, count(*) AS row_count FROM sales_feed
UNION ALL SELECT 'valid', count(*) FROM offered
UNION ALL SELECT 'deduplicated', count(*) FROM deduplicated
UNION ALL SELECT 'sampled', count(*) FROM to_load
UNION ALL SELECT 'new_retailers', count(retailer_id || retailer_name) FROM (
    SELECT retailer_id, retailer_name FROM deduplicated
    EXCEPT SELECT retailer_id, retailer_name FROM dim_retailer)
UNION ALL SELECT 'new_products', count(product_name) FROM (
    SELECT product_name FROM to_load EXCEPT SELECT product_name FROM dim_product)
UNION ALL SELECT 'new_locations', count(region || state || city) FROM (
    SELECT region, state, city FROM to_load EXCEPT SELECT region, state, city FROM dim_location)
UNION ALL SELECT 'facts', count(product_name || region || state || city) FROM to_load
