-- Exact median list price per city and list year over current listings.
WITH cur AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY listing_no ORDER BY modified_at DESC) = 1
), d AS (
    SELECT city, list_price,
           year(CASE WHEN regexp_matches(trim(list_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                     THEN try_strptime(substr(trim(list_date), 1, 10), '%Y-%m-%d')::DATE END)::INTEGER AS list_year
    FROM cur
)
SELECT city, list_year, count(*) AS listings, median(list_price) AS median_list_price
FROM d
WHERE city IS NOT NULL AND list_year IS NOT NULL AND list_price IS NOT NULL
GROUP BY city, list_year
