-- Empty text is exported like null, so such a name or place does not come back either.
SELECT date_trunc('month', invoice_date)::DATE AS sale_month,
    count(*) AS stored_facts,
    sum(total_sales)::DECIMAL(18, 2) AS stored_sales,
    count(*) FILTER (is_loadable) AS restored_facts,
    (sum(total_sales) FILTER (is_loadable))::DECIMAL(18, 2) AS restored_sales
FROM (
    SELECT *, product_name <> '' AND region <> '' AND state <> '' AND city <> '' AS is_loadable
    FROM {{described_facts}})
GROUP BY ALL
