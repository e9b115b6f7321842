-- Distinct assumable-mortgage values (NULL included) with row counts.
SELECT assumable_mortgage, count(*) AS rows
FROM listings
GROUP BY assumable_mortgage
