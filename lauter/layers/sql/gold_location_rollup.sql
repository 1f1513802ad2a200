WITH current_versions AS (
    SELECT *
    FROM silver_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC) = 1
)
SELECT
    CAST(3 - grouping(country) - grouping(state) - grouping(brewery_type) AS INTEGER) AS depth,
    country,
    state,
    brewery_type,
    count(*) AS breweries,
    count(website_url) AS with_website
FROM current_versions
GROUP BY ROLLUP (country, state, brewery_type)
HAVING count(*) > 0
