SELECT
    id,
    row_hash,
    name,
    try_cast(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT) AS phone_clean,
    regexp_replace(lower(website_url), '[^a-z0-9./:-]', '', 'g') AS url_clean
FROM silver_history
WHERE name IS NOT NULL
