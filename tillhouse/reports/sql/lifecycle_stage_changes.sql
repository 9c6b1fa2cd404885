WITH days AS (
    SELECT product_id, invoice_date::DATE AS sale_date,
        (sum(sum(units_sold)) OVER (PARTITION BY product_id ORDER BY sale_date))::BIGINT AS cumulative_units
    FROM sales_transaction JOIN dim_product USING (product_id)
    WHERE invoice_date IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY product_id, sale_date
), changes AS (
    SELECT *,
        CASE WHEN cumulative_units < 500 THEN 'Introduction' WHEN cumulative_units <= 2000 THEN 'Growth'
            WHEN cumulative_units <= 5000 THEN 'Maturity' ELSE 'Decline' END AS lifecycle_stage,
        lag(lifecycle_stage) OVER (PARTITION BY product_id ORDER BY sale_date) AS previous_stage
    FROM days
    QUALIFY lifecycle_stage IS DISTINCT FROM previous_stage
)
SELECT *,
    (sale_date - lag(sale_date) OVER (PARTITION BY product_id ORDER BY sale_date))::INTEGER
        AS days_in_previous_stage
FROM changes
