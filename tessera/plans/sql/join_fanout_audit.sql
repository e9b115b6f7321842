-- Left join output rows with both rounded coordinates versus longitude alone.
WITH w AS (
    SELECT CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
    FROM walk_scores
), both_keys AS (
    SELECT lat, lon, count(*) AS n FROM w WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
), lon_keys AS (
    SELECT lon, count(*) AS n FROM w WHERE lon IS NOT NULL GROUP BY 1
)
SELECT 'both' AS key_choice, count(*) AS listing_rows, sum(greatest(coalesce(b.n, 0), 1))::BIGINT AS output_rows
FROM listings AS l LEFT JOIN both_keys AS b ON round(l.latitude, 5) = b.lat AND round(l.longitude, 5) = b.lon
UNION ALL
SELECT 'longitude_only', count(*), sum(greatest(coalesce(o.n, 0), 1))::BIGINT
FROM listings AS l LEFT JOIN lon_keys AS o ON round(l.longitude, 5) = o.lon
