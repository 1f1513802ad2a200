WITH current_versions AS (
    SELECT *
    FROM silver_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC) = 1
),
contenders AS (
    SELECT id, name, brewery_type, state, phone, fetched_at AS as_of, record_id FROM bronze_records WHERE id IS NOT NULL
    UNION ALL
    SELECT id, name, brewery_type, state, phone, ingestion_time, NULL FROM current_versions
)
SELECT *
FROM contenders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC, record_id DESC NULLS LAST) = 1
