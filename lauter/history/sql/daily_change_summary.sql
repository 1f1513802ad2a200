WITH daily AS (
    SELECT
        id,
        CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
        [
            name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
            country, longitude, latitude, phone, website_url, state, street
        ] AS fields
    FROM bronze_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetch_date ORDER BY fetched_at DESC, record_id DESC) = 1
),
compared AS (
    SELECT *, lag(fields) OVER (PARTITION BY id ORDER BY fetch_date) AS earlier
    FROM daily
)
SELECT
    fetch_date,
    count(*) FILTER (earlier IS NULL) AS first_seen,
    count(earlier) FILTER (fields IS DISTINCT FROM earlier) AS changed,
    count(earlier) FILTER (fields IS NOT DISTINCT FROM earlier) AS unchanged
FROM compared
GROUP BY fetch_date
