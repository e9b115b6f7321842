-- Distinct gaps in days between consecutive reports, with their counts.
WITH d AS (
    SELECT CASE WHEN regexp_matches(trim(report_date), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(substr(trim(report_date), 1, 10), '%Y-%m-%d')::DATE END AS report_date
    FROM rate_reports
), g AS (
    SELECT (report_date - lag(report_date) OVER (ORDER BY report_date))::INTEGER AS gap_days FROM d WHERE report_date IS NOT NULL
)
SELECT gap_days, count(*) AS occurrences FROM g GROUP BY gap_days
