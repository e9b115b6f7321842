-- 1 for an attached garage, 0 for detached only, else NULL.
SELECT listing_no, modified_at, garage_description,
       CASE WHEN contains(garage_description, 'Attached Garage') THEN 1
            WHEN contains(garage_description, 'Detached Garage') THEN 0 END AS has_attached_garage
FROM listings
