WITH flagged AS (
    SELECT sales_method, region, state, strftime(invoice_date, '%Y-%m') AS month, total_sales,
        sales_method || region || state || product_name IS NOT NULL
            AND row_seq = min(row_seq) OVER (PARTITION BY sales_method, region, state, product_name) AS sampled
    FROM {{valid_sales}}
), members AS (
    SELECT attribute, member,
        count(*) AS feed_rows,
        count(*) FILTER (sampled) AS sample_rows,
        coalesce(sum(total_sales), 0)::DECIMAL(18, 2) AS feed_sales,
        coalesce(sum(total_sales) FILTER (sampled), 0)::DECIMAL(18, 2) AS sample_sales
    FROM flagged UNPIVOT INCLUDE NULLS (member FOR attribute IN (sales_method, region, state, month))
    GROUP BY attribute, member
)
SELECT *,
    100 * feed_sales::DOUBLE / nullif(sum(feed_sales) OVER (PARTITION BY attribute), 0) AS feed_share,
    100 * sample_sales::DOUBLE / nullif(sum(sample_sales) OVER (PARTITION BY attribute), 0) AS sample_share
FROM members
