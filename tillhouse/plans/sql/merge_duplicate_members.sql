WITH moves AS (SELECT * FROM {{latest_key_map}} WHERE entry_id <> latest_id)
SELECT transaction_id,
    coalesce(r.latest_id, fact.retailer_entry_id) AS retailer_entry_id,
    coalesce(p.latest_id, fact.product_id) AS product_id,
    coalesce(l.latest_id, fact.location_id) AS location_id,
    total_sales,
    coalesce(r.latest_id, p.latest_id, l.latest_id) IS NOT NULL AS is_moved
FROM sales_transaction AS fact
LEFT JOIN moves AS r ON r.dimension = 'retailer' AND r.entry_id = fact.retailer_entry_id
LEFT JOIN moves AS p ON p.dimension = 'product' AND p.entry_id = fact.product_id
LEFT JOIN moves AS l ON l.dimension = 'location' AND l.entry_id = fact.location_id
