-- One row per garage tag, split at each exact ', '.
WITH t AS (
    SELECT listing_no, modified_at, string_split(garage_description, ', ') AS tags
    FROM listings
    WHERE garage_description IS NOT NULL
)
SELECT listing_no, modified_at, (generate_subscripts(tags, 1) - 1)::INTEGER AS position, unnest(tags) AS tag
FROM t
