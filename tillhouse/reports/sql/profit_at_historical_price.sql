SELECT product_id, count(*) AS fact_count, count(valid_from) AS facts_with_history,
    (sum(total_sales) - sum(units_sold * coalesce(history.price_per_unit, entry.price_per_unit)))::DECIMAL(18, 2)
        AS historical_profit,
    (sum(total_sales) - sum(units_sold * entry.price_per_unit))::DECIMAL(18, 2) AS stored_price_profit
FROM sales_transaction
JOIN dim_product AS entry USING (product_id)
LEFT JOIN {{product_price_history}} AS history
    ON history.product_name = entry.product_name
    AND invoice_date::DATE >= valid_from AND invoice_date::DATE < coalesce(valid_to, 'infinity')
GROUP BY product_id
