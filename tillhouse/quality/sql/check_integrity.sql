WITH ids AS (
    SELECT 'retailer_entry_id' AS column_name, retailer_entry_id AS id, 'dim_retailer' AS table_name
    FROM dim_retailer
    UNION ALL SELECT 'product_id', product_id, 'dim_product' FROM dim_product
    UNION ALL SELECT 'location_id', location_id, 'dim_location' FROM dim_location
), facts AS (
    SELECT 'sales_transaction' AS table_name, transaction_id, retailer_entry_id, product_id, location_id
    FROM sales_transaction
    UNION ALL
    SELECT 'transaction_inserts', transaction_id, retailer_entry_id, product_id, location_id
    FROM transaction_inserts
), cells AS (
    SELECT column_name, id, table_name
    FROM facts UNPIVOT INCLUDE NULLS (id FOR column_name IN (
        transaction_id, retailer_entry_id, product_id, location_id))
)
SELECT table_name, column_name, 'primary_key' AS check_kind,
    count(*) - count(DISTINCT id) AS violations, count(*) - count(id) AS null_rows
FROM (SELECT * FROM ids UNION ALL SELECT * FROM cells WHERE column_name = 'transaction_id')
GROUP BY table_name, column_name
UNION ALL
SELECT cells.table_name, column_name, 'foreign_key', count(cells.id) - count(ids.id), count(*) - count(cells.id)
FROM cells LEFT JOIN ids USING (column_name, id)
WHERE column_name <> 'transaction_id'
GROUP BY cells.table_name, column_name
