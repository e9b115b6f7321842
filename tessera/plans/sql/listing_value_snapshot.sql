-- Value ratios and prior-year city median for listings without an assumable
-- mortgage and with a typical log sale price.
WITH kept AS (
    SELECT *, CASE WHEN close_price > 0 THEN ln(close_price) END AS lx
    FROM listings
    WHERE assumable_mortgage IS NULL OR assumable_mortgage NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')
), s AS (SELECT avg(lx) AS m, stddev_samp(lx) AS sd FROM kept
), f AS (
    SELECT kept.*,
           CASE WHEN regexp_matches(trim(list_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(substr(trim(list_date), 1, 10), '%Y-%m-%d')::DATE END AS parsed_date
    FROM kept, s
    WHERE sd > 0 AND lx > m - 3 * sd AND lx < m + 3 * sd
)
SELECT f.listing_no, f.modified_at,
       f.assessed_valuation / nullif(f.list_price, 0) AS assessed_to_list,
       f.taxes / nullif(f.list_price, 0) AS tax_to_list,
       f.bedrooms::DOUBLE / nullif(f.baths_total, 0) AS bed_to_baths,
       f.parsed_date AS list_date,
       m.median_home_value AS prior_year_median
FROM f LEFT JOIN median_prices AS m ON f.city = m.city AND year(f.parsed_date) - 1 = m.year
