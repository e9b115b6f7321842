-- Distinct valid listing rows with the list date parsed.
WITH p AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(trim(list_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN try_strptime(substr(trim(list_date), 1, 10), '%Y-%m-%d')::DATE END AS list_date)
    FROM listings
)
SELECT DISTINCT * FROM p
WHERE list_date IS NOT NULL AND list_price > 0 AND (days_on_market IS NULL OR days_on_market >= 0)
