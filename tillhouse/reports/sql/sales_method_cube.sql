SELECT grouping(sale_month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
    grouping(sales_method) = 1 AS all_methods, sale_month, region, sales_method,
    count(*) AS fact_count, count(DISTINCT product_id) AS product_count,
    sum(units_sold)::BIGINT AS total_units_sold, sum(total_sales)::DECIMAL(18, 2) AS total_sales,
    sum(operating_profit)::DECIMAL(18, 2) AS operating_profit
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS sale_month FROM sales_transaction)
LEFT JOIN dim_location USING (location_id)
GROUP BY CUBE (sale_month, region, sales_method)
HAVING count(*) > 0
