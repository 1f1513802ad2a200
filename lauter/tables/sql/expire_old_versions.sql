SELECT id, row_hash, state, ingestion_time
FROM silver_history
QUALIFY coalesce(
    lead(ingestion_time) OVER (PARTITION BY id ORDER BY ingestion_time, source_file, row_hash)
        >= TIMESTAMPTZ '2025-10-01 00:00:00+00',
    true
)
