SELECT
    record_id,
    id,
    md5(concat_ws('||',
        address_1, address_2, address_3, brewery_type, city, country, id, latitude, longitude,
        name, phone, postal_code, state, state_province, street, website_url, _rescued_data
    )) AS row_hash
FROM bronze_records
