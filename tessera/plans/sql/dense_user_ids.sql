-- Dense 0-based ids of the distinct user names in code-point order.
SELECT user_name, (row_number() OVER (ORDER BY user_name) - 1)::INTEGER AS user_id
FROM (SELECT DISTINCT user_name FROM ratings_wide WHERE user_name IS NOT NULL)
