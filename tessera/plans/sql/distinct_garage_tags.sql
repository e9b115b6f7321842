-- Distinct garage tags with their number of occurrences.
SELECT tag, count(*) AS occurrences
FROM (SELECT unnest(string_split(garage_description, ', ')) AS tag FROM listings WHERE garage_description IS NOT NULL)
GROUP BY tag
