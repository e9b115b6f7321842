-- Listings per weekday of the list date, NULL dates as one group.
WITH d AS (
    SELECT CASE WHEN regexp_matches(trim(list_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(substr(trim(list_date), 1, 10), '%Y-%m-%d')::DATE END AS list_date
    FROM listings
)
SELECT (dayofweek(list_date) + 1)::INTEGER AS weekday, count(*) AS rows
FROM d
GROUP BY 1
