-- The newest version of every listing number.
SELECT * FROM listings
QUALIFY row_number() OVER (PARTITION BY listing_no ORDER BY modified_at DESC) = 1
