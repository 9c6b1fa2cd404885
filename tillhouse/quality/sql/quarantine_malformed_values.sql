WITH cells AS (
    SELECT raw.row_seq, raw.source_file,
        unnest(['invoice_date', 'price_per_unit', 'units_sold', 'total_sales', 'operating_profit',
            'operating_margin']) AS column_name,
        unnest([raw.invoice_date, raw.price_per_unit, raw.units_sold, raw.total_sales, raw.operating_profit,
            raw.operating_margin]) AS raw_value,
        unnest([typed.invoice_date IS NULL, typed.price_per_unit IS NULL, typed.units_sold IS NULL,
            typed.total_sales IS NULL, typed.operating_profit IS NULL, typed.operating_margin IS NULL]) AS unread
    FROM sales_feed AS raw JOIN {{clean_sales_feed}} AS typed USING (row_seq)
)
SELECT row_seq, column_name, source_file, raw_value FROM cells WHERE unread AND trim(raw_value, ' ') <> ''
