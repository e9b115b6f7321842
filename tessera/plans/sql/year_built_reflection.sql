-- Year built reflected (newest = 1) and its inverse natural log.
WITH m AS (SELECT max(year_built) AS top FROM listings)
SELECT listing_no, modified_at, year_built,
       (top + 1 - year_built)::INTEGER AS reflected_year_built,
       CASE WHEN top + 1 - year_built > 1 THEN 1.0 / ln(top + 1 - year_built) END AS adj_year_built
FROM listings, m
