WITH ids AS (
    SELECT transaction_id, inserted_at::DATE AS insert_date, inserted_at::DATE - invoice_date::DATE AS delay,
        total_sales, count(*) AS copies
    FROM transaction_inserts
    GROUP BY ALL
)
SELECT insert_date,
    CASE WHEN delay < 0 THEN 'ahead' WHEN delay = 0 THEN 'same_day' WHEN delay <= 7 THEN 'week'
        WHEN delay <= 31 THEN 'month' WHEN delay > 31 THEN 'older' ELSE 'undated' END AS lateness,
    sum(copies)::BIGINT AS deliveries, count(*) AS fact_count,
    sum(total_sales)::DECIMAL(18, 2) AS total_sales, max(delay)::INTEGER AS max_delay_days
FROM ids
GROUP BY ALL
