WITH dollars AS (
    SELECT *, [
        if(amount < 0, '-$', '$') || format('{:,}', trunc(abs(amount))::BIGINT) || right(amount::VARCHAR, 3)
        FOR amount IN [price_per_unit, total_sales, operating_profit]
    ] AS amounts
    FROM {{described_facts}}
)
SELECT transaction_id,
    nullif(retailer_name, '') AS retailer_name,
    retailer_id::VARCHAR AS retailer_id,
    strftime(invoice_date, '%d/%m/%Y') AS invoice_date,
    nullif(region, '') AS region,
    nullif(state, '') AS state,
    nullif(city, '') AS city,
    nullif(product_name, '') AS product_name,
    amounts[1] AS price_per_unit,
    format('{:,}', units_sold) AS units_sold,
    amounts[2] AS total_sales,
    amounts[3] AS operating_profit,
    (operating_margin * 100)::INTEGER || '%' AS operating_margin,
    nullif(sales_method, '') AS sales_method
FROM dollars
