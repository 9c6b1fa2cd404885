SELECT source_file,
    count(*) AS rows_read,
    count(*) FILTER (NOT is_valid) AS rows_malformed,
    count(*) FILTER (is_valid AND NOT is_loaded) AS rows_dropped,
    count(*) FILTER (is_loaded) AS facts_loaded,
    (sum(units_sold) FILTER (is_loaded))::BIGINT AS total_units_sold,
    (sum(total_sales) FILTER (is_loaded))::DECIMAL(18, 2) AS total_sales
FROM (
    SELECT *, is_valid AND product_name || region || state || city IS NOT NULL AS is_loaded
    FROM {{clean_sales_feed}})
GROUP BY source_file
