SELECT source_file, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    count(*) FILTER (length(cell) > 255) AS too_long_count
FROM sales_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    retailer_name, invoice_date, region, state, city, product_name, price_per_unit, units_sold, total_sales,
    operating_profit, operating_margin, sales_method))
GROUP BY source_file, column_name
