WITH days AS (
    SELECT product_name, invoice_date, arg_max(price_per_unit, row_seq) AS price
    FROM {{valid_sales}}
    WHERE product_name IS NOT NULL AND invoice_date IS NOT NULL AND price_per_unit IS NOT NULL
    GROUP BY product_name, invoice_date
), changes AS (
    SELECT * FROM days
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_name ORDER BY invoice_date)
)
SELECT product_name, invoice_date AS valid_from, lead(invoice_date) OVER timeline AS valid_to,
    price AS price_per_unit, (row_number() OVER timeline)::INTEGER AS version_no
FROM changes
WINDOW timeline AS (PARTITION BY product_name ORDER BY invoice_date)
