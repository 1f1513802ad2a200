WITH gaps AS (
    SELECT
        id,
        fetched_at,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY id ORDER BY fetched_at) AS gap
    FROM bronze_records
    WHERE id IS NOT NULL
),
numbered AS (
    SELECT
        id,
        fetched_at,
        count(*) FILTER (gap > epoch_us(INTERVAL 192 HOUR)) OVER (PARTITION BY id ORDER BY fetched_at) AS spell
    FROM gaps
)
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings
FROM numbered
GROUP BY id, spell
