-- Header references not yet in the warehouse, with first record and record count.
WITH h AS (
  SELECT DISTINCT _seq, order_ref
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
)
SELECT order_ref, min(_seq) AS first_seq, count(*) AS records
FROM h WHERE order_ref NOT IN (SELECT order_ref FROM po_order WHERE order_ref IS NOT NULL)
GROUP BY order_ref
