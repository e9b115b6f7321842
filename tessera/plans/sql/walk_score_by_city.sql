-- Average walk score of current listings per city.
WITH cur AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY listing_no ORDER BY modified_at DESC) = 1
), w AS (
    SELECT CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon,
           walk_score
    FROM walk_scores
), best AS (
    SELECT lat, lon, max(walk_score) AS score FROM w WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
)
SELECT c.city, count(*) AS listings, count(b.score) AS scored, avg(b.score) AS mean_walk_score
FROM cur AS c LEFT JOIN best AS b ON round(c.latitude, 5) = b.lat AND round(c.longitude, 5) = b.lon
GROUP BY c.city
