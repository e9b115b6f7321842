-- Listings left-joined to walk scores, keeping both sides' coordinates.
WITH w AS (
    SELECT latitude, longitude, walk_score,
           CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
    FROM walk_scores
)
SELECT l.listing_no, l.modified_at, round(l.latitude, 5) AS latitude, round(l.longitude, 5) AS longitude,
       w.latitude AS walk_latitude, w.longitude AS walk_longitude, w.walk_score
FROM listings AS l
LEFT JOIN w ON round(l.latitude, 5) = w.lat AND round(l.longitude, 5) = w.lon
