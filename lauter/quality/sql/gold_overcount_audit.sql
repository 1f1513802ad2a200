WITH ranked AS (
    SELECT
        id,
        state,
        row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC) AS age
    FROM silver_history
)
SELECT
    state,
    count(*) AS version_count,
    count(DISTINCT id) AS ever_listed,
    count(*) FILTER (age = 1) AS now_listed,
    count(*) FILTER (age > 1) AS overcount
FROM ranked
GROUP BY state
