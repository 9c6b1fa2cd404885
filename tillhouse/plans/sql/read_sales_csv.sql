SELECT file_name, line_no,
    nullif(fields[list_position(titles, 'Retailer')], '') AS retailer_name,
    nullif(fields[list_position(titles, 'Retailer ID')], '') AS retailer_id,
    nullif(fields[list_position(titles, 'Invoice Date')], '') AS invoice_date,
    nullif(fields[list_position(titles, 'Region')], '') AS region,
    nullif(fields[list_position(titles, 'State')], '') AS state,
    nullif(fields[list_position(titles, 'City')], '') AS city,
    nullif(fields[list_position(titles, 'Product')], '') AS product_name,
    nullif(fields[list_position(titles, 'Price per Unit')], '') AS price_per_unit,
    nullif(fields[list_position(titles, 'Units Sold')], '') AS units_sold,
    nullif(fields[list_position(titles, 'Total Sales')], '') AS total_sales,
    nullif(fields[list_position(titles, 'Operating Profit')], '') AS operating_profit,
    nullif(fields[list_position(titles, 'Operating Margin')], '') AS operating_margin,
    nullif(fields[list_position(titles, 'Sales Method')], '') AS sales_method
FROM {{csv_line_fields}}
WHERE has_good_header AND NOT is_header AND NOT is_broken
