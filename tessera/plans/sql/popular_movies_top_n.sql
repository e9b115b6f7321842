-- The 10 movies with the most raters in the clean ratings.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
), s AS (
    SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating FROM clean GROUP BY movie_id
)
SELECT (row_number() OVER (ORDER BY raters DESC, mean_rating DESC, movie_id))::INTEGER AS rank,
       s.movie_id, m.title, raters, mean_rating
FROM s LEFT JOIN movies AS m USING (movie_id)
QUALIFY rank <= 10
