-- School districts indexed by descending frequency, ties by ascending text.
WITH f AS (
    SELECT school_district, count(*) AS n FROM listings WHERE school_district IS NOT NULL GROUP BY 1
), r AS (
    SELECT school_district, (row_number() OVER (ORDER BY n DESC, school_district) - 1)::DOUBLE AS school_index FROM f
)
SELECT l.listing_no, l.modified_at, l.school_district, r.school_index
FROM listings AS l LEFT JOIN r ON l.school_district = r.school_district
