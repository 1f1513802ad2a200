WITH newest AS (
    SELECT state
    FROM bronze_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT state, count(*) AS breweries
FROM newest
GROUP BY state
