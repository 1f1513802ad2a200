SELECT
    state,
    nullif(count(*) FILTER (ingestion_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'), 0) AS first_total,
    count(*) AS total_number_of_breweries
FROM silver_history
GROUP BY state
