-- The logged inserts whose id is not stored yet, each once.
SELECT DISTINCT * FROM transaction_inserts ANTI JOIN sales_transaction USING (transaction_id)
