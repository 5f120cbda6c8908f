-- Orders no line references.
SELECT order_id, order_ref FROM po_order o
WHERE NOT EXISTS (SELECT 1 FROM po_order_line ol WHERE ol.order_id = o.order_id)
