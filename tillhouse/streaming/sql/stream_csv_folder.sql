SELECT file_name, status, count(row_seq) AS facts_loaded, sum(units_sold)::BIGINT AS total_units_sold,
    sum(total_sales)::DECIMAL(18, 2) AS total_sales
FROM {{validate_csv_files}}
LEFT JOIN (
    SELECT * FROM {{sampled_csv_records}} WHERE product_name || region || state || city IS NOT NULL
) USING (file_name)
GROUP BY file_name, status
