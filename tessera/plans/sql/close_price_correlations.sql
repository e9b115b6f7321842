-- Pearson correlation of lot, foundation and yard size with sale price over complete pairs.
WITH x AS (
    SELECT acres::DOUBLE AS acres, foundation_size::DOUBLE AS foundation_size,
           acres * 43560.0 - foundation_size AS yard_size, close_price AS y
    FROM listings
), p AS (
    SELECT 'acres' AS feature, acres AS f, y FROM x
    UNION ALL SELECT 'foundation_size', foundation_size, y FROM x
    UNION ALL SELECT 'yard_size', yard_size, y FROM x
), ok AS (
    SELECT feature, f, y FROM p WHERE f IS NOT NULL AND y IS NOT NULL AND NOT isnan(f) AND NOT isnan(y)
)
SELECT feature, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(f) > 0 AND var_samp(y) > 0 THEN corr(f, y) END AS correlation
FROM ok GROUP BY feature
