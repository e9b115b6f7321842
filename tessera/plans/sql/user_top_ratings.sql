-- The most active user's 20 highest clean ratings, best first.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
), who AS (
    SELECT user_id FROM clean GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT (row_number() OVER (ORDER BY rating DESC, rated_at DESC, movie_id))::INTEGER AS rank,
       user_id, movie_id, rating, rated_at
FROM clean WHERE user_id = (SELECT user_id FROM who)
QUALIFY rank <= 20
