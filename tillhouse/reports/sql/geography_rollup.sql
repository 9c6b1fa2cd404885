WITH levels AS (
    SELECT 3 - bit_count(grouping(region, state, city)) AS depth, region, state, city, count(*) AS fact_count,
        sum(units_sold)::BIGINT AS total_units_sold, sum(total_sales)::DECIMAL(18, 2) AS total_sales
    FROM sales_transaction LEFT JOIN dim_location USING (location_id)
    GROUP BY ROLLUP (region, state, city)
    HAVING count(*) > 0
)
SELECT ['total', 'region', 'state', 'city'][child.depth + 1] AS geo_level, child.* EXCLUDE (depth),
    100 * child.total_sales::DOUBLE / nullif(parent.total_sales, 0) AS share_of_parent
FROM levels AS child
LEFT JOIN levels AS parent
    ON parent.depth = child.depth - 1
    AND (parent.depth < 1 OR parent.region IS NOT DISTINCT FROM child.region)
    AND (parent.depth < 2 OR parent.state IS NOT DISTINCT FROM child.state)
