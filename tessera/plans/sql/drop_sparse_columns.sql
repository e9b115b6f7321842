-- NULL count and share of every listing column and whether it is kept (share not above 0.6).
WITH a AS (
    SELECT count(*) AS total_rows,
           [
        {'column_name': 'listing_no', 'null_count': count(*) FILTER (WHERE listing_no IS NULL)},
        {'column_name': 'city', 'null_count': count(*) FILTER (WHERE city IS NULL)},
        {'column_name': 'list_date', 'null_count': count(*) FILTER (WHERE list_date IS NULL)},
        {'column_name': 'list_price', 'null_count': count(*) FILTER (WHERE list_price IS NULL)},
        {'column_name': 'close_price', 'null_count': count(*) FILTER (WHERE close_price IS NULL)},
        {'column_name': 'assessed_valuation', 'null_count': count(*) FILTER (WHERE assessed_valuation IS NULL)},
        {'column_name': 'taxes', 'null_count': count(*) FILTER (WHERE taxes IS NULL)},
        {'column_name': 'acres', 'null_count': count(*) FILTER (WHERE acres IS NULL)},
        {'column_name': 'foundation_size', 'null_count': count(*) FILTER (WHERE foundation_size IS NULL)},
        {'column_name': 'sqft_above', 'null_count': count(*) FILTER (WHERE sqft_above IS NULL)},
        {'column_name': 'sqft_below', 'null_count': count(*) FILTER (WHERE sqft_below IS NULL)},
        {'column_name': 'bedrooms', 'null_count': count(*) FILTER (WHERE bedrooms IS NULL)},
        {'column_name': 'baths_total', 'null_count': count(*) FILTER (WHERE baths_total IS NULL)},
        {'column_name': 'year_built', 'null_count': count(*) FILTER (WHERE year_built IS NULL)},
        {'column_name': 'days_on_market', 'null_count': count(*) FILTER (WHERE days_on_market IS NULL)},
        {'column_name': 'assumable_mortgage', 'null_count': count(*) FILTER (WHERE assumable_mortgage IS NULL)},
        {'column_name': 'garage_description', 'null_count': count(*) FILTER (WHERE garage_description IS NULL)},
        {'column_name': 'school_district', 'null_count': count(*) FILTER (WHERE school_district IS NULL)},
        {'column_name': 'pool_description', 'null_count': count(*) FILTER (WHERE pool_description IS NULL)},
        {'column_name': 'fence', 'null_count': count(*) FILTER (WHERE fence IS NULL)},
        {'column_name': 'basement', 'null_count': count(*) FILTER (WHERE basement IS NULL)},
        {'column_name': 'remarks', 'null_count': count(*) FILTER (WHERE remarks IS NULL)},
        {'column_name': 'latitude', 'null_count': count(*) FILTER (WHERE latitude IS NULL)},
        {'column_name': 'longitude', 'null_count': count(*) FILTER (WHERE longitude IS NULL)},
        {'column_name': 'modified_at', 'null_count': count(*) FILTER (WHERE modified_at IS NULL)}
           ] AS cols
    FROM listings
), u AS (SELECT total_rows, unnest(cols) AS c FROM a)
SELECT c.column_name, c.null_count, c.null_count / nullif(total_rows, 0)::DOUBLE AS null_share,
       coalesce(NOT (c.null_count / nullif(total_rows, 0)::DOUBLE > 0.6), true) AS kept
FROM u
