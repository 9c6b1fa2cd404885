WITH monthly AS (
    SELECT region, date_trunc('month', invoice_date)::DATE AS sale_month, sum(total_sales) AS sales
    FROM sales_transaction LEFT JOIN dim_location USING (location_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.region, this.sale_month, this.sales::DECIMAL(18, 2) AS total_sales,
    100 * this.sales::DOUBLE / nullif(sum(this.sales) OVER (PARTITION BY this.sale_month), 0) AS market_share,
    100 * (this.sales - month_ago.sales)::DOUBLE / nullif(abs(month_ago.sales), 0) AS month_growth,
    100 * (this.sales - year_ago.sales)::DOUBLE / nullif(abs(year_ago.sales), 0) AS year_growth
FROM monthly AS this
LEFT JOIN monthly AS month_ago
    ON month_ago.region IS NOT DISTINCT FROM this.region
    AND month_ago.sale_month = this.sale_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago
    ON year_ago.region IS NOT DISTINCT FROM this.region
    AND year_ago.sale_month = this.sale_month - INTERVAL 12 MONTH
