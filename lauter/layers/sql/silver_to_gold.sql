SELECT state, count(id) AS total_number_of_breweries
FROM silver_history
GROUP BY state
