SELECT invoice_date::DATE AS sale_date, sum(total_sales)::DECIMAL(18, 2) AS total_daily_sales
FROM sales_transaction
GROUP BY ALL
