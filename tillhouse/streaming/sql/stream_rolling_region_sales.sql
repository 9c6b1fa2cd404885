WITH copies AS (
    SELECT *, invoice_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM (SELECT DISTINCT * FROM transaction_inserts) LEFT JOIN dim_location USING (location_id)
    WHERE invoice_date IS NOT NULL
)
SELECT window_start, window_start + 7 AS window_end, region, sales_method, count(*) AS fact_count,
    sum(units_sold)::BIGINT AS total_units_sold, sum(total_sales)::DECIMAL(18, 2) AS total_sales
FROM copies
GROUP BY window_start, region, sales_method
