WITH RECURSIVE links AS (
    SELECT a.retailer_entry_id AS here, b.retailer_entry_id AS there
    FROM dim_retailer AS a JOIN dim_retailer AS b USING (retailer_id)
    UNION
    SELECT a.retailer_entry_id, b.retailer_entry_id
    FROM dim_retailer AS a JOIN dim_retailer AS b USING (retailer_name)
    WHERE trim(retailer_name, ' ') <> ''
), reachable (retailer_entry_id, other) AS (
    SELECT retailer_entry_id, retailer_entry_id FROM dim_retailer
    UNION
    SELECT retailer_entry_id, there FROM reachable JOIN links ON here = other
), sales AS (
    SELECT retailer_entry_id AS other, sum(total_sales) AS amount FROM sales_transaction GROUP BY ALL
)
SELECT retailer_entry_id, min(other) AS group_id, count(*) AS group_size,
    sum(amount)::DECIMAL(18, 2) AS group_sales
FROM reachable LEFT JOIN sales USING (other)
GROUP BY retailer_entry_id
