WITH counted AS (
    SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, count(*) AS records
    FROM bronze_records
    GROUP BY fetch_date
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY)) AS DATE) AS fetch_date
    FROM counted
),
compared AS (
    SELECT
        fetch_date,
        coalesce(records, 0) AS record_count,
        CASE WHEN count(*) OVER earlier = 7 THEN CAST(median(record_count) OVER earlier AS BIGINT) END AS baseline
    FROM calendar LEFT JOIN counted USING (fetch_date)
    WINDOW earlier AS (ORDER BY fetch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN record_count = 0 THEN 'missing'
        WHEN baseline IS NULL THEN 'unknown'
        WHEN record_count * 2 < baseline THEN 'low'
        WHEN record_count > baseline * 2 THEN 'high'
        ELSE 'ok'
    END AS alert
FROM compared
