-- The rows of an enclosing `raw_rows` with their date and numbers typed, and is_valid.
WITH stripped AS (
    SELECT *,
        trim(invoice_date, ' ') AS date_text,
        trim(regexp_replace(price_per_unit, '[$,]', '', 'g'), ' ') AS price_text,
        trim(replace(units_sold, ',', ''), ' ') AS units_text,
        trim(regexp_replace(total_sales, '[$,]', '', 'g'), ' ') AS sales_text,
        trim(regexp_replace(operating_profit, '[$,]', '', 'g'), ' ') AS profit_text,
        trim(replace(operating_margin, '%', ''), ' ') AS margin_text
    FROM raw_rows
), parsed AS (
    SELECT * EXCLUDE (date_text, price_text, units_text, sales_text, profit_text, margin_text),
        CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}')
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS day,
        CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(price_text AS DECIMAL(18, 2)) END AS price,
        CASE WHEN regexp_full_match(units_text, '[+-]?[0-9]+')
            THEN TRY_CAST(units_text AS INTEGER) END AS units,
        CASE WHEN regexp_full_match(sales_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(sales_text AS DECIMAL(18, 2)) END AS sales,
        CASE WHEN regexp_full_match(profit_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(profit_text AS DECIMAL(18, 2)) END AS profit,
        CASE WHEN regexp_full_match(margin_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN (TRY_CAST(margin_text AS DECIMAL(5, 0)) * 0.01)::DECIMAL(5, 2) END AS margin
    FROM stripped
)
SELECT * EXCLUDE (day, price, units, sales, profit, margin)
    REPLACE (day AS invoice_date, price AS price_per_unit, units AS units_sold, sales AS total_sales,
        profit AS operating_profit, margin AS operating_margin),
    (day IS NOT NULL OR coalesce(trim(parsed.invoice_date, ' '), '') = '')
    AND (price IS NOT NULL OR coalesce(trim(parsed.price_per_unit, ' '), '') = '')
    AND (units IS NOT NULL OR coalesce(trim(parsed.units_sold, ' '), '') = '')
    AND (sales IS NOT NULL OR coalesce(trim(parsed.total_sales, ' '), '') = '')
    AND (profit IS NOT NULL OR coalesce(trim(parsed.operating_profit, ' '), '') = '')
    AND (margin IS NOT NULL OR coalesce(trim(parsed.operating_margin, ' '), '') = '') AS is_valid
FROM parsed
