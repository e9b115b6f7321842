-- One-hot school district vectors of length k - 1 (the last index is all zeros).
WITH f AS (
    SELECT school_district, count(*) AS n FROM listings WHERE school_district IS NOT NULL GROUP BY 1
), r AS (
    SELECT school_district, row_number() OVER (ORDER BY n DESC, school_district) - 1 AS idx FROM f
), k AS (SELECT count(*) AS k FROM f)
SELECT l.listing_no, l.modified_at, l.school_district,
       CASE WHEN r.idx IS NOT NULL THEN
            list_transform(range(0, (SELECT k FROM k) - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END::DOUBLE)
       END AS school_vec
FROM listings AS l LEFT JOIN r ON l.school_district = r.school_district
