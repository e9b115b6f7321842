-- Lot size in square feet and yard size.
SELECT listing_no, modified_at,
       acres * 43560.0 AS lot_size_sqft,
       acres * 43560.0 - foundation_size AS yard_size
FROM listings
