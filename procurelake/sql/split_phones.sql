-- Spaces removed, then the first two non-empty pieces between ',' and '.'.
WITH h AS (
  SELECT DISTINCT _seq, NULLIF(supp_contact_number, '') AS phone
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
)
SELECT _seq,
       regexp_extract_all(replace(phone, ' ', ''), '[^,.]+')[1] AS contact_number_1,
       regexp_extract_all(replace(phone, ' ', ''), '[^,.]+')[2] AS contact_number_2
FROM h
