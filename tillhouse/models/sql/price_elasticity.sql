WITH points AS (
    SELECT product_name, units_sold, ln(total_sales::DOUBLE / units_sold) AS x, ln(units_sold) AS y
    FROM {{named_facts}}
    WHERE units_sold > 0 AND total_sales > 0
)
SELECT product_name, count(*) AS fact_count, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
    regr_r2(y, x) AS r_squared
FROM points
GROUP BY product_name
HAVING count(*) >= 20 AND count(DISTINCT units_sold) > 1 AND stddev_pop(x) > 0.01
