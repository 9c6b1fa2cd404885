SELECT product_id, entry.product_name, entry.price_per_unit AS old_price, upserted.price_per_unit AS new_price,
    (sum(total_sales) - sum(units_sold * entry.price_per_unit))::DECIMAL(18, 2) AS old_profit,
    (sum(total_sales) - sum(units_sold * upserted.price_per_unit))::DECIMAL(18, 2) AS new_profit,
    (new_profit - old_profit)::DECIMAL(18, 2) AS profit_change
FROM {{upsert_products}} AS upserted
JOIN dim_product AS entry USING (product_id)
JOIN sales_transaction USING (product_id)
WHERE outcome = 'updated'
GROUP BY product_id, entry.product_name, old_price, new_price
