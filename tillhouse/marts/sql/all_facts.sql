-- The stored facts, with a null inserted_at, and the new ones.
SELECT * FROM sales_transaction UNION ALL BY NAME SELECT * FROM {{new_facts}}
