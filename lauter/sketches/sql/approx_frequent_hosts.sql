WITH hosts AS (
    SELECT regexp_extract(
        regexp_replace(regexp_replace(lower(trim(website_url, ' ')), '^https?://', ''), '^www\.', ''),
        '^[^/?#:]*'
    ) AS host
    FROM bronze_records
)
SELECT host, count(*) AS approx_records
FROM hosts
WHERE host != ''
GROUP BY host
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
