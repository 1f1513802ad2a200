WITH arrivals AS (
    SELECT
        id,
        md5(concat_ws('||',
            address_1, address_2, address_3, brewery_type, city, country, id, latitude, longitude,
            name, phone, postal_code, state, state_province, street, website_url, _rescued_data
        )) AS row_hash,
        CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS days_late
    FROM bronze_records
    WHERE id IS NOT NULL
),
versions AS (
    SELECT
        CAST(allowance AS INTEGER) AS allowed_days,
        count(*) FILTER (days_late > allowance) AS dropped,
        min(days_late) > allowance AS is_lost
    FROM (SELECT *, unnest(range(15)) AS allowance FROM arrivals)
    GROUP BY allowance, id, row_hash
)
SELECT allowed_days, CAST(sum(dropped) AS BIGINT) AS records_dropped, count(*) FILTER (is_lost) AS versions_lost
FROM versions
GROUP BY allowed_days
