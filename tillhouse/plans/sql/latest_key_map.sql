WITH entries AS (
    SELECT 'retailer' AS dimension, retailer_entry_id AS entry_id, [retailer_id::VARCHAR, retailer_name] AS parts
    FROM dim_retailer
    UNION ALL SELECT 'product', product_id, [product_name] FROM dim_product
    UNION ALL SELECT 'location', location_id, [region, state, city] FROM dim_location
)
SELECT dimension, entry_id, max(entry_id) OVER same_key AS latest_id, count(*) OVER same_key AS entry_count
FROM entries
WINDOW same_key AS (PARTITION BY dimension, parts, CASE WHEN list_count(parts) < len(parts) THEN entry_id END)
