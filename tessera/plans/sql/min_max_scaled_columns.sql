-- Min-max scaling of three columns; a constant column gives NULL.
WITH r AS (
    SELECT min(days_on_market) AS d_lo, max(days_on_market) AS d_hi,
           min(CASE WHEN NOT isnan(list_price) THEN list_price END) AS p_lo,
           max(CASE WHEN NOT isnan(list_price) THEN list_price END) AS p_hi,
           min(sqft_above) AS s_lo, max(sqft_above) AS s_hi
    FROM listings
)
SELECT listing_no, modified_at,
       CASE WHEN d_hi > d_lo THEN (days_on_market - d_lo)::DOUBLE / (d_hi - d_lo) END AS scaled_days_on_market,
       CASE WHEN p_hi > p_lo AND NOT isnan(list_price) THEN (list_price - p_lo) / (p_hi - p_lo) END AS scaled_list_price,
       CASE WHEN s_hi > s_lo THEN (sqft_above - s_lo)::DOUBLE / (s_hi - s_lo) END AS scaled_sqft_above
FROM listings, r
