WITH hashed AS (
    SELECT
        source_file,
        id,
        md5(concat_ws('||',
            address_1, address_2, address_3, brewery_type, city, country, id, latitude, longitude,
            name, phone, postal_code, state, state_province, street, website_url, _rescued_data
        )) AS row_hash
    FROM bronze_records
)
SELECT
    h.source_file,
    count(*) AS record_count,
    count(*) FILTER (h.id IS NULL) AS rejected,
    count(s.id) AS stored,
    count(h.id) FILTER (s.id IS NULL) AS pending,
    count(DISTINCT [h.id, h.row_hash]) FILTER (h.id IS NOT NULL AND s.id IS NULL) AS pending_versions
FROM hashed AS h LEFT JOIN silver_history AS s ON h.id = s.id AND h.row_hash = s.row_hash
GROUP BY h.source_file
