WITH to_load AS {{sampled_csv_records}}
SELECT * EXCLUDE (row_seq) FROM {{loaded_sales}}
