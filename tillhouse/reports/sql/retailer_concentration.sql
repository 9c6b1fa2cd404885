WITH sums AS (
    SELECT region, state, date_trunc('quarter', invoice_date)::DATE AS sale_quarter, sum(total_sales) AS sales
    FROM {{described_facts}}
    WHERE retailer_id IS NOT NULL AND region || state IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY region, state, sale_quarter, retailer_id
    HAVING sales > 0
), shares AS (
    SELECT *, 100 * sales::DOUBLE / sum(sales) OVER market AS share,
        row_number() OVER (market ORDER BY sales DESC) AS place
    FROM sums
    WINDOW market AS (PARTITION BY region, state, sale_quarter)
)
SELECT region, state, sale_quarter, count(*) AS retailer_count, sum(sales)::DECIMAL(18, 2) AS total_sales,
    max(share) AS top_share, sum(share) FILTER (place <= 3) AS top_three_share,
    sum(share * share) AS concentration_index
FROM shares
GROUP BY ALL
