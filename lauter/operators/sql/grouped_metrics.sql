SELECT
    country,
    state,
    count(id) AS id_count,
    count(website_url) AS with_website,
    avg(longitude) FILTER (isfinite(longitude)) AS avg_longitude,
    avg(latitude) FILTER (isfinite(latitude)) AS avg_latitude,
    min(latitude) FILTER (isfinite(latitude)) AS min_latitude,
    max(latitude) FILTER (isfinite(latitude)) AS max_latitude,
    min(name) AS min_name
FROM brewery_listings
GROUP BY country, state
