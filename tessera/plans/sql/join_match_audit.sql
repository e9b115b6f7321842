-- Matched and unmatched listing rows for rounded and unrounded coordinates.
WITH w AS (
    SELECT CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon,
           walk_score
    FROM walk_scores
), wk AS (
    SELECT lat, lon, count(*) AS n_walk, count(walk_score) AS n_scored
    FROM w WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
), k AS (
    SELECT 'rounded' AS key_choice, round(latitude, 5) AS lat, round(longitude, 5) AS lon FROM listings
    UNION ALL
    SELECT 'unrounded', latitude, longitude FROM listings
)
SELECT key_choice,
       count(*) AS listing_rows,
       count(*) FILTER (WHERE coalesce(n_walk, 0) > 0) AS matched,
       count(*) FILTER (WHERE coalesce(n_walk, 0) = 0) AS unmatched,
       count(*) FILTER (WHERE coalesce(n_walk, 0) > 0 AND n_scored = 0) AS null_score,
       sum(greatest(coalesce(n_walk, 0), 1))::BIGINT AS output_rows
FROM k LEFT JOIN wk ON k.lat = wk.lat AND k.lon = wk.lon
GROUP BY key_choice
