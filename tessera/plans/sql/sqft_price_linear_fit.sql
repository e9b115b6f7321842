-- Least-squares line of sale price on total area and on baths per 1,000 square feet.
WITH x AS (
    SELECT (sqft_above + sqft_below)::DOUBLE AS total_sqft,
           baths_total::DOUBLE / nullif((sqft_above + sqft_below) / 1000.0, 0) AS baths_per_1000_sqft,
           close_price AS y
    FROM listings
), p AS (
    SELECT 'total_sqft' AS feature, total_sqft AS f, y FROM x
    UNION ALL SELECT 'baths_per_1000_sqft', baths_per_1000_sqft, y FROM x
), ok AS (SELECT * FROM p WHERE f IS NOT NULL AND y IS NOT NULL AND NOT isnan(f) AND NOT isnan(y))
SELECT feature, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(f) > 0 THEN regr_slope(y, f) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(f) > 0 THEN regr_intercept(y, f) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(f) > 0 THEN power(corr(f, y), 2) END AS r2
FROM ok GROUP BY feature
