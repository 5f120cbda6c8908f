-- Distinct trimmed incoming supplier names, known when the warehouse has exactly that name.
WITH h AS (
  SELECT DISTINCT NULLIF(trim(NULLIF(supplier_name, ''), ' '), '') AS name
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
)
SELECT name, name IN (SELECT name FROM po_supplier WHERE name IS NOT NULL) AS known
FROM h WHERE name IS NOT NULL
