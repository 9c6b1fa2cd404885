SELECT row_seq, source_file,
    first_value(row_seq) OVER copies AS first_row_seq,
    first_value(source_file) OVER copies AS first_source_file,
    row_number() OVER copies AS copy_no
FROM sales_feed
WINDOW copies AS (
    PARTITION BY retailer_name, retailer_id, invoice_date, region, state, city, product_name, price_per_unit,
        units_sold, total_sales, operating_profit, operating_margin, sales_method
    ORDER BY row_seq)
QUALIFY copy_no > 1
