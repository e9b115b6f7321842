-- Exact repeated rows and re-rated user-movie pairs in the raw feed.
WITH d AS (SELECT DISTINCT * FROM ratings),
p AS (SELECT user_id, movie_id, count(DISTINCT rated_at) AS times FROM d GROUP BY 1, 2)
SELECT (SELECT count(*) FROM ratings) AS rows,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d) AS repeated_rows,
       count(*) AS pairs,
       count(*) FILTER (WHERE times >= 2) AS rerated_pairs
FROM p
