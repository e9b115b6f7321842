-- Per-user rating activity over clean ratings.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
)
SELECT user_id, count(*) AS movies, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at, (max(rated_at)::DATE - min(rated_at)::DATE)::INTEGER AS active_days
FROM clean GROUP BY user_id
