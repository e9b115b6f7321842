-- Listings whose log sale price lies strictly within mean ± 3 sample standard deviations.
WITH x AS (
    SELECT listing_no, modified_at, close_price, CASE WHEN close_price > 0 THEN ln(close_price) END AS log_close_price
    FROM listings
), s AS (SELECT avg(log_close_price) AS m, stddev_samp(log_close_price) AS sd FROM x)
SELECT listing_no, modified_at, close_price, log_close_price
FROM x, s
WHERE sd > 0 AND log_close_price > m - 3 * sd AND log_close_price < m + 3 * sd
