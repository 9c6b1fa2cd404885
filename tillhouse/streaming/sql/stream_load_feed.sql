WITH to_load AS (SELECT *, row_seq AS load_no FROM {{valid_sales}})
SELECT * EXCLUDE (transaction_id) FROM {{loaded_sales}}
