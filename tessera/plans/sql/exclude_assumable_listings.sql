-- Listings without an assumable mortgage; NULL is kept.
SELECT listing_no, modified_at, assumable_mortgage
FROM listings
WHERE assumable_mortgage IS NULL
   OR assumable_mortgage NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')
