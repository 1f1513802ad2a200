WITH current_versions AS (
    SELECT *
    FROM silver_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC) = 1
),
exported AS (
    SELECT *
    FROM brewery_listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing_id DESC) = 1
)
SELECT
    coalesce(e.id, c.id) AS id,
    CASE
        WHEN c.id IS NULL THEN 'insert'
        WHEN e.id IS NULL THEN 'delete'
        WHEN [e.name, e.brewery_type, e.city, e.state, e.phone, e.website_url]
            IS DISTINCT FROM [c.name, c.brewery_type, c.city, c.state, c.phone, c.website_url] THEN 'update'
        ELSE 'keep'
    END AS change_kind,
    if(e.id IS NULL, c.name, e.name) AS name,
    if(e.id IS NULL, c.state, e.state) AS state
FROM current_versions AS c FULL JOIN exported AS e ON c.id = e.id
