SELECT
    id,
    row_hash,
    CAST(row_number() OVER versions AS INTEGER) AS version_no,
    name,
    state,
    ingestion_time AS valid_from,
    lead(ingestion_time) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM silver_history
WINDOW versions AS (PARTITION BY id ORDER BY ingestion_time, source_file, row_hash)
