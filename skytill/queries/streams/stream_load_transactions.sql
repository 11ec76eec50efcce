-- The stream ends where the batch load does.
SELECT * FROM load_transactions
