-- Users, movies, clean ratings and the filled share of the user-by-movie matrix.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
)
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, count(*) AS ratings,
       count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)) AS filled_share
FROM clean
