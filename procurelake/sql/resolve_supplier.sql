-- Suppliers matching each header record's trimmed name, and the id when exactly one.
WITH h AS (
  SELECT DISTINCT _seq, NULLIF(trim(NULLIF(supplier_name, ''), ' '), '') AS name
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
), s AS (
  SELECT name, count(*) AS n, max(supplier_id) AS id FROM po_supplier GROUP BY name
)
SELECT h._seq, COALESCE(s.n, 0) AS match_count, CASE WHEN s.n = 1 THEN s.id END AS supplier_id
FROM h LEFT JOIN s ON s.name = h.name
