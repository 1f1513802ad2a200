WITH checked AS (
    SELECT
        *,
        try_cast(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT) AS phone_clean,
        coalesce(NOT isnan(longitude) AND NOT isnan(latitude), false) AS has_point,
        (
            SELECT bool_or(
                longitude BETWEEN min_longitude AND max_longitude AND latitude BETWEEN min_latitude AND max_latitude
            )
            FROM state_areas
            WHERE state_name = state
        ) AS is_inside
    FROM brewery_listings
)
SELECT
    country,
    count(*) AS listings,
    count(*) FILTER (id IS NULL OR name IS NULL OR state IS NULL) AS missing_required,
    count(phone) FILTER (phone_clean IS NULL) AS bad_phone,
    count(*) FILTER (regexp_matches(trim(website_url, ' '), '[^A-Za-z0-9./:-]')) AS lossy_url,
    count(*) FILTER (NOT has_point) AS no_point,
    count(*) FILTER (has_point AND NOT is_inside) AS outside_state
FROM checked
GROUP BY country
