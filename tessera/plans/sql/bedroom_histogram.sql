-- Equal-width histogram of bedroom counts, 10 bins, empty bins included.
WITH v AS (SELECT bedrooms::DOUBLE AS x FROM listings WHERE bedrooms IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
b AS (
    SELECT CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w)::INTEGER, 9) END AS bin, count(*) AS rows
    FROM v, s GROUP BY 1
), bins AS (SELECT range::INTEGER AS bin FROM range(10))
SELECT bins.bin, lo + bins.bin * w AS low, lo + (bins.bin + 1) * w AS high, coalesce(b.rows, 0) AS rows
FROM bins CROSS JOIN s LEFT JOIN b ON bins.bin = b.bin
WHERE s.lo IS NOT NULL
