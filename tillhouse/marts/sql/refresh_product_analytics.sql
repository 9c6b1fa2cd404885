WITH priced_facts AS (SELECT *, product_id AS product FROM sales_transaction JOIN dim_product USING (product_id))
SELECT product AS product_id, * EXCLUDE (product) FROM {{product_measures}}
