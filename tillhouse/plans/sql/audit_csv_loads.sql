WITH files AS {{validate_csv_files}}, sampled AS {{sampled_csv_records}}, deduplicated AS (
    SELECT * FROM {{typed_csv_records}}
    WHERE file_name IN (SELECT file_name FROM files WHERE status = 'ok')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, sales_method, region, state, product_name)
), counted AS (
    SELECT file_name, 'deduplicated' AS stage FROM deduplicated
    UNION ALL SELECT file_name, 'sampled' FROM sampled
    UNION ALL SELECT min(file_name), 'retailer' FROM deduplicated
        WHERE retailer_id || retailer_name IS NOT NULL GROUP BY retailer_id, retailer_name
    UNION ALL SELECT min(file_name), 'product' FROM sampled WHERE product_name IS NOT NULL GROUP BY product_name
    UNION ALL SELECT min(file_name), 'location' FROM sampled
        WHERE region || state || city IS NOT NULL GROUP BY region, state, city
    UNION ALL SELECT file_name, 'fact' FROM sampled WHERE product_name || region || state || city IS NOT NULL
)
SELECT file_name, status, record_count AS rows_read,
    count(*) FILTER (stage = 'deduplicated') AS rows_deduplicated,
    count(*) FILTER (stage = 'sampled') AS rows_sampled,
    count(*) FILTER (stage = 'retailer') AS new_retailers,
    count(*) FILTER (stage = 'product') AS new_products,
    count(*) FILTER (stage = 'location') AS new_locations,
    count(*) FILTER (stage = 'fact') AS facts_loaded
FROM files LEFT JOIN counted USING (file_name)
GROUP BY ALL
