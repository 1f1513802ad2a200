WITH months AS (
    SELECT last_day(make_date(2025, number, 1)) AS month_end
    FROM range(1, 13) AS numbers (number)
),
standing AS (
    SELECT month_end, state
    FROM months JOIN silver_history ON CAST(ingestion_time AT TIME ZONE 'UTC' AS DATE) <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC
    ) = 1
)
SELECT month_end, state, count(*) AS breweries
FROM standing
GROUP BY month_end, state
