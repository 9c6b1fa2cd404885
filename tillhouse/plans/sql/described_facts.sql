-- Every fact with the columns of its dimension entries; nulls for a null or unknown id.
SELECT *
FROM sales_transaction
LEFT JOIN dim_retailer USING (retailer_entry_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_location USING (location_id)
