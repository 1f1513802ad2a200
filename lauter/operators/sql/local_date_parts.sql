WITH local_times AS (
    SELECT response_id, fetched_at AT TIME ZONE 'America/Sao_Paulo' AS local_time
    FROM api_pages
)
SELECT
    response_id,
    strftime(local_time, '%Y') AS year,
    strftime(local_time, '%m') AS month,
    strftime(local_time, '%d') AS day,
    strftime(local_time, 'year=%Y/month=%m/day=%d') AS folder
FROM local_times
