-- Follow-up action per order line and invoice line.
SELECT ol.order_line_id, il.invoice_line_id, i.invoice_status,
       CASE WHEN i.invoice_status IS NULL THEN 'To verify'
            WHEN i.invoice_status = 'Pending' THEN 'To follow up' ELSE 'OK' END AS action
FROM po_order_line ol
LEFT JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
LEFT JOIN po_invoice i ON i.invoice_id = il.invoice_id
