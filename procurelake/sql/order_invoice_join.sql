-- Orders with lines and supplier, each line with its invoice lines and invoices (optional).
SELECT o.order_id, ol.order_line_id, s.supplier_id, il.invoice_line_id, il.invoice_id
FROM po_order o
JOIN po_order_line ol ON ol.order_id = o.order_id
JOIN po_supplier s ON s.supplier_id = o.supplier_id
LEFT JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
LEFT JOIN po_invoice i ON i.invoice_id = il.invoice_id
