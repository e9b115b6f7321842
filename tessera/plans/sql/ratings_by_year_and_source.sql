WITH valid AS (
    SELECT DISTINCT * FROM ratings
    WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating) AND rating * 2 = floor(rating * 2)
)
SELECT
    CAST(year(rated_at) AS INTEGER) AS year,
    count(*) FILTER (source = 'web') AS web,
    count(*) FILTER (source = 'ios') AS ios,
    count(*) FILTER (source = 'android') AS android,
    count(*) FILTER (source = 'import') AS "import",
    count(*) FILTER (source = 'tv') AS tv,
    count(*) FILTER (source IS NULL OR source NOT IN ('web', 'ios', 'android', 'import', 'tv')) AS other,
    count(*) AS ratings
FROM valid
GROUP BY ALL
