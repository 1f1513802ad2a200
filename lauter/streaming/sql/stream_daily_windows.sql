SELECT
    date_trunc('day', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    state,
    count(*) AS record_count
FROM bronze_records
WHERE epoch_us(landed_at) - epoch_us(fetched_at) <= epoch_us(INTERVAL 72 HOUR)
GROUP BY ALL
