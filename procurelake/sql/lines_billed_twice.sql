-- Line keys billed under two or more distinct invoice references.
SELECT ol.order_id, ol.order_line_number, ol.order_line_description, ol.order_line_amount,
       list_sort(list(DISTINCT i.invoice_reference)) AS invoice_refs
FROM po_order_line ol
JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
JOIN po_invoice i ON i.invoice_id = il.invoice_id
GROUP BY ALL
HAVING count(DISTINCT i.invoice_reference) >= 2
