WITH priced AS (
    SELECT transaction_id, product_id, (total_sales * 100)::DOUBLE / (units_sold::DOUBLE * 100) AS unit_price
    FROM sales_transaction
    WHERE product_id IS NOT NULL AND units_sold > 0 AND total_sales > 0
)
SELECT *, median(unit_price) OVER (PARTITION BY product_id) AS median_unit_price
FROM priced
QUALIFY round(unit_price / median_unit_price, 13) NOT BETWEEN 0.25 AND 4
