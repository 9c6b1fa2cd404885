WITH incoming AS (
    SELECT product_name, min(row_seq) AS first_row, last(price_per_unit ORDER BY row_seq) AS new_price
    FROM {{valid_sales}}
    WHERE product_name IS NOT NULL
    GROUP BY product_name
), compared AS (
    SELECT *,
        first_row IS NOT NULL AND product_id = max(product_id) OVER (PARTITION BY product_name)
            AND new_price IS DISTINCT FROM price_per_unit AS is_repriced
    FROM dim_product LEFT JOIN incoming USING (product_name)
)
SELECT product_id, product_name, if(is_repriced, new_price, price_per_unit) AS price_per_unit,
    if(is_repriced, 'updated', 'unchanged') AS outcome
FROM compared
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product) + row_number() OVER (ORDER BY first_row),
    product_name, new_price, 'inserted'
FROM incoming ANTI JOIN dim_product USING (product_name)
