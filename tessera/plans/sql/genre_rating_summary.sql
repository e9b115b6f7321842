-- Catalog movies, counted ratings and mean rating per genre.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
), pm AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS total FROM clean GROUP BY movie_id
), g AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT genre, count(*) AS movies, coalesce(sum(n), 0)::BIGINT AS ratings,
       sum(total) / nullif(coalesce(sum(n), 0), 0) AS mean_rating
FROM g LEFT JOIN pm USING (movie_id)
WHERE genre <> '(no genres listed)'
GROUP BY genre
