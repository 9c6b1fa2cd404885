-- The market mart's measures for each snapshot_date and region of an enclosing `market_facts`.
-- Ratios are whole numbers of 10^-17; adding 10 of them makes up for their truncation.
WITH ratios AS (
    SELECT *,
        (total_sales * 100)::HUGEINT * 1000000000000000 // nullif(units_sold, 0) AS unit_price,
        ((total_sales - units_sold * price_per_unit::DECIMAL(20, 2)) * 100)::HUGEINT * 1000000000000000
            // nullif(units_sold, 0) AS unit_margin,
        sum(total_sales) OVER (PARTITION BY snapshot_date) AS all_sales
    FROM market_facts
), regions AS (
    SELECT snapshot_date, region, sum(total_sales) AS sales, sum(units_sold) AS units, [
        sum(unit_price) // count(unit_price),
        sum(unit_margin) // count(unit_margin),
        (sum(total_sales) * 100)::HUGEINT * 10000000000000000000 // nullif((max(all_sales) * 100)::HUGEINT, 0)
    ] AS unrounded
    FROM ratios
    WHERE is_matched
    GROUP BY snapshot_date, region
), rounded AS (
    SELECT *, [
        (((ratio + sign(ratio) * 500000000000010) // 1000000000000000)::BIGINT * 0.01)::DECIMAL(18, 2)
        FOR ratio IN unrounded
    ] AS figures
    FROM regions
)
SELECT snapshot_date, region, sales::DECIMAL(18, 2) AS total_sales, units::BIGINT AS total_units_sold,
    figures[1] AS avg_sales_per_unit, figures[2] AS avg_margin_per_unit, figures[3] AS market_share
FROM rounded
