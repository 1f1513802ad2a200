SELECT record_id, phone, try_cast(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT) AS phone_clean
FROM bronze_records
