-- One row without weight gives every field a result, also when there are no records.
WITH weighted AS (
    SELECT *, 1 AS weight FROM bronze_records
    UNION ALL BY NAME
    SELECT 0 AS weight
),
frequencies AS (
    SELECT field_name, cell, sum(weight) AS frequency
    FROM weighted
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
        country, longitude, latitude, phone, website_url, state, street
    ))
    GROUP BY field_name, cell
)
SELECT
    field_name,
    CAST(sum(if(cell IS NULL, frequency, 0)) AS BIGINT) AS null_count,
    CAST(sum(if(trim(cell, ' ') = '', frequency, 0)) AS BIGINT) AS blank_count,
    count(cell) AS distinct_count,
    CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY frequency DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    CAST(max(if(cell IS NULL, 0, frequency)) AS BIGINT) AS top_count
FROM frequencies
GROUP BY field_name
