SELECT *, count(*) OVER stratum AS stratum_rows
FROM sales_feed
WINDOW stratum AS (PARTITION BY sales_method, region, state, product_name)
QUALIFY row_seq = min(row_seq) OVER stratum
