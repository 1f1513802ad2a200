SELECT id, row_hash, name, state
FROM silver_history
