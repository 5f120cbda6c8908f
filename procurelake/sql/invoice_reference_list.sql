-- Per order, its invoice references sorted and joined with '|'.
SELECT o.order_id, string_agg(i.invoice_reference, '|' ORDER BY i.invoice_reference) AS invoice_references
FROM po_order o
JOIN po_order_line ol ON ol.order_id = o.order_id
JOIN po_supplier s ON s.supplier_id = o.supplier_id
LEFT JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
LEFT JOIN po_invoice i ON i.invoice_id = il.invoice_id
GROUP BY o.order_id
