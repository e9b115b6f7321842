-- Every parsed report row with the preceding row's date in date order.
WITH d AS (
    SELECT CASE WHEN regexp_matches(trim(report_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(substr(trim(report_date), 1, 10), '%Y-%m-%d')::DATE END AS report_date
    FROM rate_reports
), o AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS previous_date FROM d WHERE report_date IS NOT NULL
)
SELECT report_date, previous_date, (report_date - previous_date)::INTEGER AS days_between FROM o
