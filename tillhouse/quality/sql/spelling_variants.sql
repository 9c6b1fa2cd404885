WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM sales_feed UNPIVOT (spelling FOR column_name IN (
        retailer_name, product_name, region, state, city, sales_method))
    GROUP BY column_name, spelling
)
SELECT column_name, spelling,
    first_value(spelling) OVER (variants ORDER BY row_count DESC, spelling) AS preferred_spelling,
    row_count,
    count(*) OVER variants AS variant_count
FROM spellings
WINDOW variants AS (PARTITION BY column_name, lower(strip_accents(trim(spelling, ' '))))
QUALIFY variant_count > 1
