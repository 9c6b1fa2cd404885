-- The facts whose product entry has a name.
SELECT * FROM sales_transaction JOIN dim_product USING (product_id) WHERE product_name IS NOT NULL
