WITH delayed AS (
    SELECT *, CAST(floor(epoch_us(landed_at) / 1e6) - floor(epoch_us(fetched_at) / 1e6) AS BIGINT) AS delay
    FROM bronze_records
)
SELECT
    state,
    brewery_type,
    count(id) AS id_count,
    CAST(sum(delay) AS BIGINT) AS total_delay,
    avg(delay) AS avg_delay,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM delayed
GROUP BY state, brewery_type
