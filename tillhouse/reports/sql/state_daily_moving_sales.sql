WITH daily AS (
    SELECT region, state, invoice_date::DATE AS sale_date, count(*) AS facts, sum(total_sales) AS sales
    FROM sales_transaction JOIN dim_location USING (location_id)
    WHERE region || state IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT region, state,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY region, state
), filled AS (
    SELECT region, state, sale_date, coalesce(facts, 0) AS fact_count,
        coalesce(sales, 0)::DECIMAL(18, 2) AS daily_sales
    FROM calendar LEFT JOIN daily USING (region, state, sale_date)
)
SELECT *,
    (sum(daily_sales) OVER (timeline ROWS 6 PRECEDING))::DECIMAL(18, 2) AS sales_7_days,
    (sum(daily_sales) OVER (timeline ROWS 27 PRECEDING))::DECIMAL(18, 2) AS sales_28_days,
    (sum(daily_sales) OVER (PARTITION BY region, state, year(sale_date) ORDER BY sale_date))::DECIMAL(18, 2)
        AS sales_year_to_date
FROM filled
WINDOW timeline AS (PARTITION BY region, state ORDER BY sale_date)
