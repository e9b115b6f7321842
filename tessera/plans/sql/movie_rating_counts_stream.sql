-- Daily counts and means of distinct valid ratings loaded within 48 hours.
WITH d AS (
    SELECT DISTINCT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
)
SELECT movie_id, rated_at::DATE AS day, count(*) AS ratings, avg(rating) AS mean_rating
FROM d
WHERE epoch_us(loaded_at) - epoch_us(rated_at) <= 172800000000
GROUP BY 1, 2
