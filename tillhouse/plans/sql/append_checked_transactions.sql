SELECT transaction_id, count(*) AS deliveries,
    any_value(CASE
        WHEN transaction_id IN (SELECT transaction_id FROM sales_transaction) THEN 'duplicate_id'
        WHEN retailer_entry_id IS NOT NULL
            AND retailer_entry_id NOT IN (SELECT retailer_entry_id FROM dim_retailer) THEN 'unknown_retailer'
        WHEN product_id IS NOT NULL
            AND product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
        WHEN location_id IS NOT NULL
            AND location_id NOT IN (SELECT location_id FROM dim_location) THEN 'unknown_location'
        ELSE 'appended'
    END) AS outcome
FROM transaction_inserts
GROUP BY transaction_id
