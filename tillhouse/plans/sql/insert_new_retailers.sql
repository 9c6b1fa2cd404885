SELECT *, false AS is_new FROM dim_retailer
UNION ALL
SELECT (SELECT coalesce(max(retailer_entry_id), 0) FROM dim_retailer) + row_number() OVER (ORDER BY min(row_seq)),
    retailer_id, retailer_name, true
FROM sales_feed ANTI JOIN dim_retailer USING (retailer_id, retailer_name)
WHERE retailer_id IS NOT NULL AND retailer_name IS NOT NULL
GROUP BY retailer_id, retailer_name
