WITH yearly AS (
    SELECT product_name, year(invoice_date)::INTEGER AS sale_year, sum(units_sold)::BIGINT AS units,
        sum(total_sales)::DECIMAL(18, 2) AS sales
    FROM {{named_facts}}
    WHERE invoice_date IS NOT NULL AND units_sold IS NOT NULL AND total_sales IS NOT NULL
    GROUP BY product_name, sale_year
    HAVING units > 0
), paired AS (
    SELECT later.product_name, later.sale_year, later.units AS total_units_sold, earlier.units AS previous_units,
        later.sales AS total_sales, earlier.sales AS previous_sales,
        (later.units - earlier.units) * (earlier.sales * 1000)::HUGEINT // earlier.units AS tenths_of_cents
    FROM yearly AS later
    JOIN yearly AS earlier
        ON earlier.product_name = later.product_name AND earlier.sale_year = later.sale_year - 1
)
SELECT * EXCLUDE (tenths_of_cents),
    round(tenths_of_cents::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS volume_effect,
    (total_sales - previous_sales - volume_effect)::DECIMAL(18, 2) AS price_effect
FROM paired
