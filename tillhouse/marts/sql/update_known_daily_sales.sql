SELECT sale_date,
    summary.total_daily_sales AS previous_sales,
    list_sum([summary.total_daily_sales, sum(total_sales)])::DECIMAL(18, 2) AS total_daily_sales,
    count(transaction_id) AS facts_applied
FROM {{build_daily_sales}} AS summary LEFT JOIN {{new_facts}} ON invoice_date::DATE = sale_date
GROUP BY sale_date, summary.total_daily_sales
