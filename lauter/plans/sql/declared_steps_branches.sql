WITH named AS (SELECT * FROM silver_history WHERE name IS NOT NULL)
SELECT 'state' AS branch, state AS group_value, count(DISTINCT id) AS breweries FROM named GROUP BY state
UNION ALL
SELECT 'brewery_type', brewery_type, count(DISTINCT id) FROM named GROUP BY brewery_type
