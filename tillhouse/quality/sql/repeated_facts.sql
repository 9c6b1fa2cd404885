SELECT transaction_id, first_value(transaction_id) OVER copies AS first_transaction_id,
    row_number() OVER copies AS copy_no, total_sales
FROM sales_transaction
WINDOW copies AS (
    PARTITION BY retailer_entry_id, product_id, location_id, invoice_date, units_sold, total_sales,
        operating_profit, operating_margin, sales_method
    ORDER BY transaction_id)
QUALIFY copy_no > 1
