-- RMSE of a per-movie mean predictor on ratings made from 2019 on.
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
), train AS (SELECT * FROM clean WHERE rated_at < TIMESTAMP '2019-01-01'),
test AS (SELECT * FROM clean WHERE rated_at >= TIMESTAMP '2019-01-01'),
mm AS (SELECT movie_id, avg(rating) AS mean FROM train GROUP BY movie_id)
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
       sqrt(avg(power(t.rating - coalesce(mm.mean, (SELECT avg(rating) FROM train)), 2))) AS rmse
FROM test AS t LEFT JOIN mm USING (movie_id)
