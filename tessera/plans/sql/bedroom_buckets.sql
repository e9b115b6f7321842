-- Bedroom counts bucketed at 0, 1, 2, 3, 4, 5 and infinity.
SELECT listing_no, modified_at, bedrooms,
       CASE WHEN bedrooms IS NULL THEN NULL
            WHEN bedrooms >= 5 THEN 5.0
            ELSE floor(bedrooms)::DOUBLE END AS bedroom_bucket
FROM listings
