SELECT record_id, website_url, regexp_replace(lower(website_url), '[^a-z0-9./:-]', '', 'g') AS url_clean
FROM bronze_records
