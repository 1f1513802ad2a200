WITH current_versions AS (
    SELECT *
    FROM silver_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, source_file DESC, row_hash DESC) = 1
),
spellings AS (
    SELECT state_code, unnest([lower(trim(state_name, ' ')), lower(trim(state_code, ' '))]) AS spelling
    FROM state_areas
),
matches AS (
    SELECT coalesce(
        (SELECT min(state_code) FROM spellings WHERE spelling = lower(trim(state, ' '))),
        (SELECT min(state_code) FROM spellings WHERE spelling = lower(trim(state_province, ' ')))
    ) AS matched_code
    FROM current_versions
)
SELECT state_code, state_name, count(matched_code) AS breweries
FROM state_areas LEFT JOIN matches ON matched_code = state_code
GROUP BY state_code, state_name
UNION ALL
SELECT NULL, NULL, count(*) FROM matches WHERE matched_code IS NULL
