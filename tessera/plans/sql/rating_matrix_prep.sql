-- Long rating rows of the distinct wide rows with dense user and movie ids.
WITH l AS (
    UNPIVOT (SELECT DISTINCT * FROM ratings_wide) ON COLUMNS(* EXCLUDE (user_name)) INTO NAME movie VALUE rating
), u AS (
    SELECT user_name, (row_number() OVER (ORDER BY user_name) - 1)::INTEGER AS user_id
    FROM (SELECT DISTINCT user_name FROM l)
), m AS (
    SELECT movie, (row_number() OVER (ORDER BY movie) - 1)::INTEGER AS movie_id
    FROM (SELECT DISTINCT movie FROM l)
)
SELECT l.user_name, l.movie, l.rating, u.user_id, m.movie_id
FROM l JOIN u USING (user_name) JOIN m USING (movie)
