WITH rows_ AS (
    SELECT listing_no, days_on_market, sqft_above, sqft_below,
           CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price,
           CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude, CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
           CASE WHEN regexp_full_match(trim(list_date), '\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                THEN try_strptime(left(trim(list_date), 10), '%Y-%m-%d')::DATE END AS list_date,
           rank() OVER (PARTITION BY listing_no ORDER BY modified_at DESC NULLS LAST) AS age
    FROM listings
), homes AS (
    SELECT listing_no, max(list_date) AS list_date, max(days_on_market) AS days, max(close_price) AS close_price,
           max(sqft_above) + max(sqft_below) AS area, max(latitude) AS lat, max(longitude) AS lon
    FROM rows_ WHERE age = 1 GROUP BY 1
), sold AS (
    SELECT *, list_date + days AS sale_date FROM homes WHERE close_price > 0 AND days >= 0
), pairs AS (
    SELECT u.listing_no, s.listing_no AS comparable_no, s.sale_date, s.close_price,
           round(2 * 6371000 * asin(least(1, sqrt(sin(radians(u.lat - s.lat) / 2) ** 2
               + cos(radians(u.lat)) * cos(radians(s.lat)) * sin(radians(u.lon - s.lon) / 2) ** 2))))::BIGINT AS distance_m
    FROM homes u JOIN sold s ON u.list_date - s.sale_date BETWEEN 0 AND 365 AND 5 * abs(s.area - u.area) <= u.area
    WHERE (u.close_price IS NULL OR u.close_price <= 0) AND u.lat IS NOT NULL AND u.lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listing_no ORDER BY distance_m, comparable_no)::INTEGER AS rank
    FROM pairs
)
SELECT listing_no, rank, comparable_no, distance_m, sale_date, close_price FROM ranked WHERE rank <= 5
