-- Week-over-week change of the 30-year rate, one row per report date.
WITH d AS (
    SELECT DISTINCT
           CASE WHEN regexp_matches(trim(report_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(substr(trim(report_date), 1, 10), '%Y-%m-%d')::DATE END AS report_date,
           rate_30yr
    FROM rate_reports
)
SELECT report_date, rate_30yr,
       lag(rate_30yr) OVER w AS previous_rate,
       rate_30yr - lag(rate_30yr) OVER w AS rate_change,
       (report_date - lag(report_date) OVER w)::INTEGER AS days_between
FROM d WHERE report_date IS NOT NULL
WINDOW w AS (ORDER BY report_date)
