WITH rates AS (
    SELECT try_strptime(trim(report_date), '%Y-%m-%d')::DATE AS report_date, max(rate_30yr) AS rate_30yr
    FROM rate_reports
    WHERE regexp_full_match(trim(report_date), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(report_date), '%Y-%m-%d') IS NOT NULL
    GROUP BY 1
), listed AS (
    SELECT listing_no, modified_at,
           CASE WHEN regexp_full_match(trim(list_date), '\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                THEN try_strptime(left(trim(list_date), 10), '%Y-%m-%d')::DATE END AS list_date
    FROM listings
)
SELECT listing_no, modified_at, list_date, report_date, rate_30yr
FROM listed ASOF LEFT JOIN rates ON listed.list_date >= rates.report_date
