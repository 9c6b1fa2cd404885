WITH to_load AS (SELECT *, row_seq AS load_no FROM {{valid_sales}}),
    market_facts AS (SELECT *, true AS is_matched, NULL AS snapshot_date FROM {{loaded_sales}})
SELECT * EXCLUDE (snapshot_date) FROM {{market_measures}}
