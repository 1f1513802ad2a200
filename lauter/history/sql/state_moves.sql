WITH steps AS (
    SELECT id, lag(state) OVER versions AS from_state, state AS to_state
    FROM silver_history
    WINDOW versions AS (PARTITION BY id ORDER BY ingestion_time, source_file, row_hash)
    QUALIFY row_number() OVER versions > 1
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT id) AS breweries
FROM steps
WHERE from_state IS DISTINCT FROM to_state
GROUP BY from_state, to_state
