-- Orders matching each line record's parent reference, and the id when exactly one.
WITH l AS (
  SELECT DISTINCT _seq, regexp_extract_all(order_ref, '[^-]+')[1] AS parent_ref
  FROM po_extract WHERE strpos(order_ref, '-') > 0
), o AS (
  SELECT order_ref, count(*) AS n, max(order_id) AS id FROM po_order GROUP BY order_ref
)
SELECT l._seq, COALESCE(o.n, 0) AS match_count, CASE WHEN o.n = 1 THEN o.id END AS order_id
FROM l LEFT JOIN o ON o.order_ref = l.parent_ref
