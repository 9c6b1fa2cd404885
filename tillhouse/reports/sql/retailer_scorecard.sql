SELECT retailer_id, retailer_name, count(*) AS fact_count, count(DISTINCT product_id) AS product_count,
    min(invoice_date)::DATE AS first_sale_date, max(invoice_date)::DATE AS last_sale_date,
    sum(fact.total_sales)::DECIMAL(18, 2) AS total_sales,
    sum(fact.operating_profit)::DECIMAL(18, 2) AS operating_profit,
    (sum(fact.operating_profit) FILTER (fact.total_sales IS NOT NULL))::DOUBLE
        / nullif(sum(fact.total_sales) FILTER (fact.operating_profit IS NOT NULL), 0) AS weighted_margin,
    rank() OVER (ORDER BY sum(fact.total_sales) DESC NULLS LAST) AS sales_rank
FROM sales_transaction AS fact LEFT JOIN dim_retailer USING (retailer_entry_id)
GROUP BY retailer_id, retailer_name
