WITH offered AS (
    SELECT row_seq, source_file,
        (retailer_id, retailer_name, product_name, region, state, city, invoice_date, units_sold, total_sales,
            sales_method) AS sale,
        row_number() OVER (PARTITION BY sale ORDER BY row_seq) AS turn
    FROM {{valid_sales}}
), held AS (
    SELECT transaction_id,
        (retailer_id, retailer_name, product_name, region, state, city, invoice_date::DATE, units_sold,
            total_sales, sales_method) AS sale,
        row_number() OVER (PARTITION BY sale ORDER BY transaction_id) AS turn
    FROM {{described_facts}}
)
SELECT row_seq, source_file, transaction_id
FROM offered JOIN held ON offered.sale IS NOT DISTINCT FROM held.sale AND offered.turn = held.turn
