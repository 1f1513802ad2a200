SELECT
    id, row_hash, name, brewery_type, city, state, country, phone, website_url, ingestion_time,
    count(*) OVER (PARTITION BY id) AS version_count,
    min(ingestion_time) OVER (PARTITION BY id) AS first_ingested_at
FROM silver_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC) = 1
