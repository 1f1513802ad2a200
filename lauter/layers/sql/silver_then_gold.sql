WITH hashed AS (
    SELECT
        record_id,
        id,
        state,
        md5(concat_ws('||',
            address_1, address_2, address_3, brewery_type, city, country, id, latitude, longitude,
            name, phone, postal_code, state, state_province, street, website_url, _rescued_data
        )) AS row_hash
    FROM bronze_records
    WHERE id IS NOT NULL
),
inserted AS (
    SELECT state
    FROM hashed ANTI JOIN silver_history USING (id, row_hash)
    QUALIFY row_number() OVER (PARTITION BY id, row_hash ORDER BY record_id) = 1
)
SELECT state, count(*) AS total_number_of_breweries
FROM (SELECT state FROM silver_history UNION ALL SELECT state FROM inserted)
GROUP BY state
