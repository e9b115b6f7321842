-- Per-movie statistics of clean ratings, with titles.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
)
SELECT c.movie_id, m.title, count(*) AS raters, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean AS c LEFT JOIN movies AS m USING (movie_id)
GROUP BY c.movie_id, m.title
