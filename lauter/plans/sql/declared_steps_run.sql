WITH cleaned AS (
    SELECT *, try_cast(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT) AS phone_clean
    FROM bronze_records
    WHERE id IS NOT NULL AND country IS NOT NULL
)
SELECT
    country,
    brewery_type,
    count(*) AS record_count,
    count(phone_clean) AS phone_count,
    max(phone_clean) AS max_phone,
    max(fetched_at) AS last_fetched_at
FROM cleaned
GROUP BY country, brewery_type
