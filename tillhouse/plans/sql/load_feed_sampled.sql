WITH offered AS (SELECT *, 'feed' AS load_name FROM {{valid_sales}}), to_load AS {{default_sample}}
SELECT * EXCLUDE (row_seq) REPLACE (
    transaction_id + (SELECT coalesce(max(transaction_id), 0) FROM sales_transaction) AS transaction_id)
FROM {{loaded_sales}}
