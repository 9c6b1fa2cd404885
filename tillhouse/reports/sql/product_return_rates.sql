SELECT product_name,
    coalesce(sum(units_sold) FILTER (units_sold > 0), 0)::BIGINT AS units_out,
    coalesce(-sum(units_sold) FILTER (units_sold < 0), 0)::BIGINT AS units_returned,
    coalesce(-sum(total_sales) FILTER (units_sold < 0), 0)::DECIMAL(18, 2) AS refunds,
    100 * units_returned::DOUBLE / nullif(units_out, 0) AS return_rate
FROM {{named_facts}}
GROUP BY product_name
