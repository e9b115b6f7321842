-- The 20 most expensive current listings, ties by listing number.
WITH cur AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY listing_no ORDER BY modified_at DESC) = 1
)
SELECT (row_number() OVER (ORDER BY list_price DESC, listing_no))::INTEGER AS rank, listing_no, city, list_price
FROM cur
WHERE list_price IS NOT NULL
QUALIFY rank <= 20
