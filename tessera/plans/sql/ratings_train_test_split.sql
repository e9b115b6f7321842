-- Clean ratings labelled train or test by the first 8 hex digits of
-- md5(seed 42, user_id, movie_id) as a fraction of 16^8 (test when at least 0.8).
WITH clean AS (
    SELECT * FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC) = 1
)
SELECT user_id, movie_id, rating,
       CASE WHEN ('0x' || substr(md5(concat_ws(chr(1), '42', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))), 1, 8))::BIGINT
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
FROM clean
