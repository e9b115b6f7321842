-- Parsed list date, weekday (1 = Sunday) and two weekend flags.
WITH d AS (
    SELECT listing_no, modified_at,
           CASE WHEN regexp_matches(trim(list_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(substr(trim(list_date), 1, 10), '%Y-%m-%d')::DATE END AS list_date
    FROM listings
)
SELECT listing_no, modified_at, list_date,
       (dayofweek(list_date) + 1)::INTEGER AS weekday,
       CASE WHEN dayofweek(list_date) + 1 > 5 THEN 1.0 ELSE 0.0 END::DOUBLE AS listed_on_weekend,
       (dayofweek(list_date) + 1) IN (1, 7) AS is_weekend
FROM d
