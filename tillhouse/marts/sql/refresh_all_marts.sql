SELECT output_name, row_count, sales::DECIMAL(18, 2) AS total_sales
FROM (
    SELECT unnest(['product_analytics', 'product_lifecycle_profitability']), count(*), sum(total_sales)
    FROM {{refresh_product_analytics}}
    UNION ALL
    SELECT unnest(['market_performance', 'market_penetration']), count(*), sum(total_sales)
    FROM {{refresh_market_performance}}
    UNION ALL SELECT 'daily_sales', count(*), sum(total_daily_sales) FROM {{build_daily_sales}}
    UNION ALL SELECT 'sales_transaction', count(*), sum(total_sales) FROM sales_transaction
) AS outputs (output_name, row_count, sales)
