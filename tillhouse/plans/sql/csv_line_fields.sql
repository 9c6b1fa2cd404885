-- Every non-empty CSV line with its file's header and, unless its quoting is broken, its fields.
WITH lines AS (
    SELECT file_name, line_no,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN is_header AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END
            || ',' AS body
    FROM sales_csv_lines
    WHERE line_text <> ''
), split AS (
    SELECT file_name, line_no, is_header,
        CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM lines
), headed AS (
    SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS titles FROM split
)
SELECT *,
    coalesce(list_has_all(titles, ['Retailer', 'Retailer ID', 'Invoice Date', 'Region', 'State', 'City',
        'Product', 'Price per Unit', 'Units Sold', 'Total Sales', 'Operating Profit', 'Operating Margin',
        'Sales Method']), false) AS has_good_header,
    coalesce(len(fields) <> len(titles), true) AS is_broken
FROM headed
