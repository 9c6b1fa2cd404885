WITH products AS {{upsert_products}}, loaded AS (
    SELECT * FROM {{valid_sales}}
    JOIN (SELECT product_name, max(product_id) AS product_id FROM products GROUP BY ALL) USING (product_name)
    WHERE region || state || city IS NOT NULL
), remaining AS (
    SELECT product_id, invoice_date, units_sold, total_sales FROM sales_transaction
    UNION ALL
    SELECT product_id, invoice_date, units_sold, total_sales FROM loaded
    WHERE source_file <> (SELECT source_file FROM loaded GROUP BY ALL ORDER BY count(*) DESC, source_file LIMIT 1)
        AND source_file <> (SELECT arg_max(source_file, row_seq) FROM sales_feed)
), priced_facts AS (SELECT *, product_id AS product FROM remaining JOIN products USING (product_id))
SELECT 'daily_sales' AS output_name, invoice_date::DATE AS sale_date, NULL::BIGINT AS product_id,
    count(*) AS fact_count, NULL::DATE AS date_first_sold, NULL::BIGINT AS total_units_sold,
    sum(total_sales)::DECIMAL(18, 2) AS total_sales
FROM remaining
GROUP BY sale_date
UNION ALL BY NAME
SELECT 'product_analytics' AS output_name, product AS product_id, * EXCLUDE (product)
FROM {{product_measures}} JOIN (SELECT product, count(*) AS fact_count FROM priced_facts GROUP BY ALL) USING (product)
