WITH records AS (
    SELECT DISTINCT
        record_id,
        id,
        fetched_at,
        [
            name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
            country, longitude, latitude, phone, website_url, state, street
        ] AS fields
    FROM bronze_records
    WHERE id IS NOT NULL
)
SELECT
    record_id,
    id,
    fetched_at,
    lag(record_id) OVER fetches AS previous_record_id,
    first_value(record_id) OVER (PARTITION BY id, fields ORDER BY fetched_at, record_id) AS original_record_id
FROM records
WINDOW fetches AS (PARTITION BY id ORDER BY fetched_at, record_id)
QUALIFY original_record_id != record_id AND fields IS DISTINCT FROM lag(fields) OVER fetches
