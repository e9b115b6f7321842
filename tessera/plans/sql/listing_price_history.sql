-- Every distinct listing version with the previous version's list price, the change
-- and the whole days since the previous version.
WITH v AS (SELECT DISTINCT listing_no, modified_at, list_price FROM listings)
SELECT listing_no, modified_at, list_price,
       lag(list_price) OVER w AS previous_price,
       list_price - lag(list_price) OVER w AS price_change,
       (modified_at::DATE - (lag(modified_at) OVER w)::DATE)::INTEGER AS days_since_previous
FROM v
WINDOW w AS (PARTITION BY listing_no ORDER BY modified_at)
