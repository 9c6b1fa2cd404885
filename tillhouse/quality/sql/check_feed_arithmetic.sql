SELECT row_seq,
    (total_sales - price_per_unit::DECIMAL(20, 2) * units_sold)::DECIMAL(30, 2) AS sales_gap,
    (operating_profit - operating_margin * total_sales::DECIMAL(20, 2))::DECIMAL(30, 4) AS profit_gap,
    coalesce(abs(sales_gap) > 1 + 0.01 * abs(units_sold::BIGINT), false) AS bad_sales,
    coalesce(abs(profit_gap) > 1 + 0.01 * abs(total_sales::DECIMAL(20, 2)), false) AS bad_profit
FROM {{valid_sales}}
WHERE bad_sales OR bad_profit
