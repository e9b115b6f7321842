-- Raw ratings by value (NULL and NaN are groups of their own) and validity.
SELECT rating,
       coalesce(rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2), false) AS valid,
       count(*) AS rows
FROM ratings GROUP BY rating
