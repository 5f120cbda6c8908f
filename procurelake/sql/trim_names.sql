-- Supplier key: the name without leading and trailing spaces; spaces only gives NULL.
SELECT DISTINCT _seq, NULLIF(trim(NULLIF(supplier_name, ''), ' '), '') AS name
FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
