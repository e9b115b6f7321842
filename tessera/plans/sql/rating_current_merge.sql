-- The current clean rating of every user and movie.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
)
SELECT user_id, movie_id, rating, rated_at, loaded_at, source FROM clean
