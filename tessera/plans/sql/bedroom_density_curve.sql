-- Gaussian kernel density of bedroom counts on 200 evenly spaced points from
-- min - 3h to max + 3h, bandwidth h = s * n^(-1/5).
WITH v AS (SELECT bedrooms::DOUBLE AS x FROM listings WHERE bedrooms IS NOT NULL),
s AS (
    SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
           stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM v
), g AS (
    SELECT range::INTEGER AS point, (lo - 3 * h) + range * ((hi + 3 * h) - (lo - 3 * h)) / 199.0 AS gx
    FROM s, range(200)
    WHERE n >= 2 AND sd > 0
)
SELECT g.point, g.gx AS x,
       sum(exp(-pow(g.gx - v.x, 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v CROSS JOIN s
GROUP BY g.point, g.gx, s.n, s.h
