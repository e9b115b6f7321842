WITH kept AS (
    SELECT DISTINCT * FROM ratings
    WHERE rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2) AND loaded_at - rated_at <= INTERVAL 48 HOUR
), marked AS (
    SELECT *, CASE WHEN rated_at - lag(rated_at) OVER w > INTERVAL 24 HOUR THEN 1 ELSE 0 END AS opens
    FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM marked
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS ratings, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session
