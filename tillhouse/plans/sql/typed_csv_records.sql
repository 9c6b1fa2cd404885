-- The CSV records typed like feed rows, with a retailer id that must be plain digits.
WITH raw_rows AS {{read_sales_csv}}, identified AS (
    SELECT *,
        CASE WHEN regexp_full_match(retailer_id, ' *[0-9]+ *') THEN TRY_CAST(retailer_id AS BIGINT) END AS id
    FROM {{typed_rows}}
)
SELECT * EXCLUDE (id) REPLACE (
    id AS retailer_id,
    is_valid AND (id IS NOT NULL OR coalesce(trim(identified.retailer_id, ' '), '') = '') AS is_valid)
FROM identified
