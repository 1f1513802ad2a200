SELECT id, record_id, name, state, fetched_at
FROM bronze_records ANTI JOIN silver_history USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
