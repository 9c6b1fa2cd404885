WITH dated AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY product_name))::DATE AS cohort_month
    FROM {{named_facts}}
    WHERE invoice_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT product_name) AS cohort_products FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS age_months,
    cohort_products, count(DISTINCT product_name) AS active_products,
    sum(units_sold)::BIGINT AS total_units_sold, sum(total_sales)::DECIMAL(18, 2) AS total_sales
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY ALL
