WITH totals AS (
    SELECT product_name, sum(total_sales) AS sales FROM {{named_facts}} GROUP BY product_name HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales) OVER best_first AS so_far,
        sum(sales) OVER () AS all_sales
    FROM totals
    WINDOW best_first AS (ORDER BY sales DESC, product_name)
)
SELECT product_name, sales::DECIMAL(18, 2) AS total_sales, sales_rank,
    100 * so_far::DOUBLE / all_sales AS cumulative_share,
    CASE WHEN (so_far - sales) * 100 < all_sales * 80 THEN 'A'
        WHEN (so_far - sales) * 100 < all_sales * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
