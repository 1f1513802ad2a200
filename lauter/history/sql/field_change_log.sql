WITH cells AS (
    SELECT *
    FROM silver_history
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (
        name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
        country, longitude, latitude, phone, website_url, state, street
    ))
)
SELECT id, row_hash, field_name, lag(new_value) OVER versions AS old_value, new_value, ingestion_time AS changed_at
FROM cells
WINDOW versions AS (PARTITION BY id, field_name ORDER BY ingestion_time, source_file, row_hash)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
