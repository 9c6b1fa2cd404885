WITH to_load AS (SELECT *, row_seq AS load_no FROM {{valid_sales}})
SELECT * EXCLUDE (row_seq) REPLACE (
    transaction_id + (SELECT coalesce(max(transaction_id), 0) FROM sales_transaction) AS transaction_id)
FROM {{loaded_sales}}
