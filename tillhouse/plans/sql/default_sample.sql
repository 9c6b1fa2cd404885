-- The default sample of each load_name in an enclosing `offered`, with load_no for its order.
-- The job draws its top-up at random and this takes the earliest rows, so the two agree wherever a
-- top-up takes all of the remaining rows or none.
WITH kept AS (
    SELECT *, sales_method || region || state || product_name IS NULL AS is_top_up
    FROM offered
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY load_name, sales_method, region, state, product_name)
), sampled AS (
    SELECT * FROM kept
    QUALIFY NOT is_top_up OR row_number() OVER (PARTITION BY load_name ORDER BY is_top_up, row_seq) <= 500
)
SELECT *,
    row_number() OVER (ORDER BY load_name, is_top_up, sales_method NULLS FIRST, region NULLS FIRST,
        state NULLS FIRST, product_name NULLS FIRST) AS load_no
FROM sampled
