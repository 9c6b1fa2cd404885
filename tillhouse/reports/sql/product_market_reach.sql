WITH sold AS (
    SELECT product_name, region, state, city, total_sales
    FROM {{named_facts}} JOIN dim_location USING (location_id)
    WHERE total_sales > 0 AND region || state || city IS NOT NULL
), cities AS (
    SELECT region, state, city, sum(total_sales) AS city_sales FROM sold GROUP BY ALL
)
SELECT product_name, count(DISTINCT region) AS region_count, count(DISTINCT (region, state)) AS state_count,
    count(*) AS city_count,
    100 * count(*)::DOUBLE / (SELECT count(*) FROM cities) AS city_reach,
    100 * sum(city_sales)::DOUBLE / (SELECT sum(total_sales) FROM sold) AS weighted_reach
FROM (SELECT DISTINCT product_name, region, state, city FROM sold) JOIN cities USING (region, state, city)
GROUP BY product_name
