SELECT row_seq, retailer_entry_id, product_id, location_id,
    product_id IS NOT NULL AND location_id IS NOT NULL AS has_fact_keys
FROM sales_feed
LEFT JOIN (
    SELECT retailer_id, retailer_name, max(retailer_entry_id) AS retailer_entry_id FROM dim_retailer GROUP BY ALL
) USING (retailer_id, retailer_name)
LEFT JOIN (SELECT product_name, max(product_id) AS product_id FROM dim_product GROUP BY ALL) USING (product_name)
LEFT JOIN (
    SELECT region, state, city, max(location_id) AS location_id FROM dim_location GROUP BY ALL
) USING (region, state, city)
