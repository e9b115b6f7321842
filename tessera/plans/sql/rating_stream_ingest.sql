-- Every distinct valid rating row once.
SELECT DISTINCT * FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
