-- Keyed sample: a listing number is chosen when the first 8 hex digits of
-- md5(seed, listing_no), read as a fraction of 16^8, fall below 0.5 (seed 0).
SELECT listing_no, modified_at, list_price
FROM listings
WHERE ('0x' || substr(md5(concat_ws(chr(1), '0', coalesce(CAST(listing_no AS VARCHAR), chr(0)))), 1, 8))::BIGINT
      / 4294967296.0 < 0.5
