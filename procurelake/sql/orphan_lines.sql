-- Line records whose parent has neither a header record nor a warehouse order.
WITH l AS (
  SELECT DISTINCT _seq, regexp_extract_all(order_ref, '[^-]+')[1] AS parent_ref
  FROM po_extract WHERE strpos(order_ref, '-') > 0
), k AS (
  SELECT order_ref FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
  UNION SELECT order_ref FROM po_order
)
SELECT _seq, parent_ref FROM l WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.order_ref = l.parent_ref)
