-- Count, mean, sample standard deviation, extremes and population skewness of the
-- numeric listing columns (NULL and NaN ignored).
WITH v AS (
    SELECT 'list_price' AS column_name, CASE WHEN NOT isnan(list_price) THEN list_price END AS x FROM listings
    UNION ALL SELECT 'close_price', CASE WHEN NOT isnan(close_price) THEN close_price END FROM listings
    UNION ALL SELECT 'assessed_valuation', CASE WHEN NOT isnan(assessed_valuation) THEN assessed_valuation END FROM listings
    UNION ALL SELECT 'taxes', CASE WHEN NOT isnan(taxes) THEN taxes END FROM listings
    UNION ALL SELECT 'acres', CASE WHEN NOT isnan(acres) THEN acres END FROM listings
    UNION ALL SELECT 'foundation_size', foundation_size::DOUBLE FROM listings
    UNION ALL SELECT 'sqft_above', sqft_above::DOUBLE FROM listings
    UNION ALL SELECT 'sqft_below', sqft_below::DOUBLE FROM listings
    UNION ALL SELECT 'bedrooms', bedrooms::DOUBLE FROM listings
    UNION ALL SELECT 'baths_total', baths_total::DOUBLE FROM listings
    UNION ALL SELECT 'year_built', year_built::DOUBLE FROM listings
    UNION ALL SELECT 'days_on_market', days_on_market::DOUBLE FROM listings
), m AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
    FROM v GROUP BY column_name
), c AS (
    SELECT v.column_name, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3
    FROM v JOIN m USING (column_name) WHERE x IS NOT NULL GROUP BY v.column_name
)
SELECT m.column_name, n, mean, stddev, min, max,
       CASE WHEN n > 0 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness
FROM m LEFT JOIN c USING (column_name)
