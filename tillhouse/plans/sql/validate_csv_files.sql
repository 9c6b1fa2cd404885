WITH counted AS (
    SELECT file_name,
        any_value(has_good_header) AS is_readable,
        count(*) - 1 AS records,
        count(*) FILTER (is_broken) AS broken,
        count(*) FILTER (NOT is_valid) AS malformed,
        min(line_no) FILTER (is_broken OR NOT is_valid) AS first_bad
    FROM {{csv_line_fields}} LEFT JOIN {{typed_csv_records}} USING (file_name, line_no)
    GROUP BY file_name
)
SELECT file_name,
    CASE WHEN is_readable IS NOT TRUE THEN 'bad_header' WHEN broken > 0 THEN 'broken'
        WHEN malformed > 0 THEN 'malformed' ELSE 'ok' END AS status,
    coalesce(records, 0) AS record_count,
    CASE WHEN is_readable THEN broken END AS broken_lines,
    CASE WHEN is_readable THEN malformed END AS malformed_records,
    CASE WHEN is_readable THEN first_bad END AS first_bad_line
FROM (SELECT DISTINCT file_name FROM sales_csv_lines) LEFT JOIN counted USING (file_name)
