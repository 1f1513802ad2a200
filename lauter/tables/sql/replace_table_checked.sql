WITH offered AS (
    SELECT count(*) = count(id) AS all_have_id, count(id) AS with_id, count(DISTINCT id) AS distinct_ids
    FROM brewery_listings
)
SELECT
    1 AS attempt,
    all_have_id AS accepted,
    if(all_have_id, with_id, (SELECT count(*) FROM silver_history)) AS row_count,
    if(all_have_id, distinct_ids, (SELECT count(DISTINCT id) FROM silver_history)) AS distinct_ids,
    if(all_have_id, 4, 20) AS column_count
FROM offered
UNION ALL
SELECT 2, true, with_id, distinct_ids, 4
FROM offered
