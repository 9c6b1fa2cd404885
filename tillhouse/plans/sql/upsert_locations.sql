SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location) + row_number() OVER (ORDER BY min(row_seq)),
    region, state, city, true
FROM sales_feed ANTI JOIN dim_location USING (region, state, city)
WHERE region || state || city IS NOT NULL
GROUP BY region, state, city
