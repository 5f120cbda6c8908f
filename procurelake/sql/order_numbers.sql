-- Printed order number: the reference after its two-letter prefix, when all digits.
SELECT order_id,
       CASE WHEN regexp_full_match(substr(order_ref, 3), '[0-9]+') THEN TRY_CAST(substr(order_ref, 3) AS BIGINT) END AS order_number
FROM po_order
