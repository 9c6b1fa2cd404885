-- The product mart's measures for each `product` of an enclosing `priced_facts`.
-- Unit prices are whole numbers of 10^-15 cents; adding 10 of them makes up for their truncation.
WITH sums AS (
    SELECT product, price_per_unit,
        min(invoice_date)::DATE AS first_day,
        sum(units_sold)::BIGINT AS units,
        sum(total_sales) AS sales,
        sum(units_sold * price_per_unit::DECIMAL(20, 2)) AS cost,
        sum((total_sales * 100)::HUGEINT * 1000000000000000 // nullif(units_sold, 0))
            // count(total_sales + nullif(units_sold, 0)) AS mean_price
    FROM priced_facts
    GROUP BY product, price_per_unit
)
SELECT product, first_day AS date_first_sold, units AS total_units_sold,
    sales::DECIMAL(18, 2) AS total_sales,
    (sales - cost)::DECIMAL(18, 2) AS total_profit,
    (((mean_price + sign(mean_price) * 500000000000010) // 1000000000000000)::BIGINT * 0.01)::DECIMAL(18, 2)
        AS avg_unit_price,
    price_per_unit AS avg_unit_cost,
    CASE WHEN units < 500 THEN 'Introduction' WHEN units <= 2000 THEN 'Growth'
        WHEN units <= 5000 THEN 'Maturity' ELSE 'Decline' END AS lifecycle_stage
FROM sums
