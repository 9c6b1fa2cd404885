-- The facts that an enclosing `to_load` gives, numbered along load_no and at their product's last price.
WITH priced AS (
    SELECT *, first_value(price_per_unit) OVER (PARTITION BY product_name ORDER BY load_no DESC) AS last_price
    FROM to_load
)
SELECT row_number() OVER (ORDER BY load_no) AS transaction_id, row_seq,
    CASE WHEN priced.retailer_name IS NOT NULL THEN priced.retailer_id END AS retailer_id,
    CASE WHEN priced.retailer_id IS NOT NULL THEN priced.retailer_name END AS retailer_name,
    product_name, last_price AS price_per_unit, region, state, city, invoice_date::TIMESTAMP AS invoice_date,
    units_sold, total_sales, operating_profit, operating_margin, sales_method
FROM priced
WHERE product_name || region || state || city IS NOT NULL
