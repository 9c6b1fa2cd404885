SELECT file_name, line_no, CASE WHEN has_good_header THEN 'broken' ELSE 'bad_header' END AS problem,
    NULL AS malformed_columns
FROM {{csv_line_fields}}
WHERE CASE WHEN has_good_header THEN is_broken ELSE is_header END
UNION ALL
SELECT file_name, line_no, 'malformed', concat_ws(', ',
    CASE WHEN typed.retailer_id IS NULL AND trim(raw.retailer_id, ' ') <> '' THEN 'retailer_id' END,
    CASE WHEN typed.invoice_date IS NULL AND trim(raw.invoice_date, ' ') <> '' THEN 'invoice_date' END,
    CASE WHEN typed.price_per_unit IS NULL AND trim(raw.price_per_unit, ' ') <> '' THEN 'price_per_unit' END,
    CASE WHEN typed.units_sold IS NULL AND trim(raw.units_sold, ' ') <> '' THEN 'units_sold' END,
    CASE WHEN typed.total_sales IS NULL AND trim(raw.total_sales, ' ') <> '' THEN 'total_sales' END,
    CASE WHEN typed.operating_profit IS NULL AND trim(raw.operating_profit, ' ') <> ''
        THEN 'operating_profit' END,
    CASE WHEN typed.operating_margin IS NULL AND trim(raw.operating_margin, ' ') <> ''
        THEN 'operating_margin' END)
FROM {{typed_csv_records}} AS typed JOIN {{read_sales_csv}} AS raw USING (file_name, line_no)
WHERE NOT is_valid
