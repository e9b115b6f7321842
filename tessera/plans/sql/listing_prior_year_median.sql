-- Each listing row with its city's median home value for the prior year.
WITH d AS (
    SELECT listing_no, modified_at, city,
           year(CASE WHEN regexp_matches(trim(list_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                     THEN try_strptime(substr(trim(list_date), 1, 10), '%Y-%m-%d')::DATE END)::INTEGER AS list_year
    FROM listings
)
SELECT d.listing_no, d.modified_at, d.city, d.list_year, (d.list_year - 1)::INTEGER AS report_year, m.median_home_value
FROM d LEFT JOIN median_prices AS m ON d.city = m.city AND d.list_year - 1 = m.year
