SELECT listing_id, id, name, state
FROM brewery_listings
WHERE id IS NOT NULL AND name IS NOT NULL AND state IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
