-- Exact repeated rows and multi-version listings in the raw feed.
WITH d AS (SELECT DISTINCT * FROM listings),
v AS (SELECT listing_no, count(*) AS versions FROM d GROUP BY 1)
SELECT (SELECT count(*) FROM listings) AS rows,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(*) FROM listings) - (SELECT count(*) FROM d) AS repeated_rows,
       count(*) AS listings,
       count(*) FILTER (WHERE versions >= 2) AS multi_version_listings,
       max(versions) AS max_versions
FROM v
