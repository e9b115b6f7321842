-- Per source: rows, rows loaded more than 48 hours late, and the longest delay in hours.
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 172800000000) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000.0) AS max_delay_hours
FROM ratings GROUP BY source
