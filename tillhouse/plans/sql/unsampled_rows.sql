SELECT row_seq, source_file,
    CASE WHEN sales_method || region || state || product_name IS NULL
        THEN 'incomplete_stratum' ELSE 'repeated_stratum' END AS reason,
    CASE WHEN reason = 'repeated_stratum'
        THEN min(row_seq) OVER (PARTITION BY sales_method, region, state, product_name) END AS kept_row_seq
FROM sales_feed
QUALIFY row_seq IS DISTINCT FROM kept_row_seq
