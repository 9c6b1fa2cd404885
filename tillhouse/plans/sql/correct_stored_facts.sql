WITH resent AS (
    SELECT transaction_id, row_seq, sale.total_sales AS sales, sale.operating_profit AS profit,
        sale.operating_margin AS margin
    FROM (SELECT * REPLACE (invoice_date::DATE AS invoice_date) FROM {{described_facts}})
    JOIN {{valid_sales}} AS sale
        USING (invoice_date, sales_method, units_sold, retailer_id, retailer_name, product_name, region, state, city)
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY transaction_id)
), corrected AS (
    SELECT * REPLACE (
            coalesce(sales, fact.total_sales) AS total_sales,
            coalesce(profit, fact.operating_profit) AS operating_profit,
            coalesce(margin, fact.operating_margin) AS operating_margin),
        coalesce(sales, fact.total_sales) IS DISTINCT FROM fact.total_sales
            OR coalesce(profit, fact.operating_profit) IS DISTINCT FROM fact.operating_profit
            OR coalesce(margin, fact.operating_margin) IS DISTINCT FROM fact.operating_margin AS is_changed
    FROM sales_transaction AS fact LEFT JOIN resent USING (transaction_id)
), priced_facts AS (SELECT *, product_id AS product FROM corrected JOIN dim_product USING (product_id))
SELECT transaction_id, row_seq, is_changed, corrected.total_sales, operating_profit, operating_margin,
    (sum(corrected.total_sales) OVER (PARTITION BY invoice_date::DATE))::DECIMAL(18, 2) AS total_daily_sales,
    total_profit, avg_unit_price
FROM corrected LEFT JOIN {{product_measures}} ON product = product_id
QUALIFY row_seq IS NOT NULL
