-- Days on market as a whole-number percentage of its observed range.
WITH r AS (SELECT min(days_on_market) AS lo, max(days_on_market) AS hi FROM listings)
SELECT listing_no, modified_at, days_on_market,
       CASE WHEN hi > lo THEN round(100.0 * (days_on_market - lo) / (hi - lo)) END AS days_pct
FROM listings, r
