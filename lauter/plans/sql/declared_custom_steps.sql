WITH newest AS (
    SELECT
        country,
        try_cast(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT) > 0 AS has_phone,
        contains(website_url, '.') AS has_website
    FROM bronze_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT
    country,
    CASE
        WHEN has_phone AND has_website THEN 'both'
        WHEN has_phone THEN 'phone'
        WHEN has_website THEN 'website'
        ELSE 'none'
    END AS channel,
    count(*) AS breweries
FROM newest
GROUP BY ALL
