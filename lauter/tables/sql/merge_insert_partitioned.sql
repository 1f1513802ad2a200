SELECT state, id, record_id, name
FROM bronze_records ANTI JOIN silver_history USING (state, id)
WHERE state IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, id ORDER BY fetched_at, record_id) = 1
