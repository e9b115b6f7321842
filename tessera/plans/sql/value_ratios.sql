-- Value ratios; NULL on a NULL operand or a zero divisor.
SELECT listing_no, modified_at,
       assessed_valuation / nullif(list_price, 0) AS assessed_to_list,
       taxes / nullif(list_price, 0) AS tax_to_list,
       bedrooms::DOUBLE / nullif(baths_total, 0) AS bed_to_baths
FROM listings
