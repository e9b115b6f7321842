-- Total living area and bathrooms per thousand square feet of it.
SELECT listing_no, modified_at,
       (sqft_above + sqft_below)::INTEGER AS total_sqft,
       baths_total::DOUBLE / nullif((sqft_above + sqft_below) / 1000.0, 0) AS baths_per_1000_sqft
FROM listings
