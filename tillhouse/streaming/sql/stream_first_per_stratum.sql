SELECT sales_method, region, state, product_name, row_seq, source_file, invoice_date, total_sales, stratum_rows
FROM {{dedup_keep_first}}
