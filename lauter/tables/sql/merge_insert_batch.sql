SELECT id, name, state, 0 AS merge_no FROM silver_history
UNION ALL
SELECT id, name, state, 1 FROM brewery_listings ANTI JOIN silver_history USING (id)
UNION ALL
SELECT id, name, state, 2 FROM brewery_listings WHERE id IS NULL
