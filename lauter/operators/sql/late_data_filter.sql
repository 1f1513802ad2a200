SELECT
    record_id,
    id,
    fetched_at,
    CAST(date_diff('day', fetched_at AT TIME ZONE 'UTC', landed_at AT TIME ZONE 'UTC') AS INTEGER) AS days_late
FROM bronze_records
WHERE days_late <= 3
