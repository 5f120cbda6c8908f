-- Amounts billed on pending invoices per supplier, by days waited until the latest invoice date.
WITH b AS (
  SELECT s.supplier_id, s.name, i.invoice_id, i.invoice_date, l.invoice_amount AS amount,
         date_diff('day', i.invoice_date, (SELECT max(invoice_date) FROM po_invoice)) AS age
  FROM po_invoice i
  JOIN po_invoice_line l ON l.invoice_id = i.invoice_id
  JOIN po_order_line ol ON ol.order_line_id = l.order_line_id
  JOIN po_order o ON o.order_id = ol.order_id
  JOIN po_supplier s ON s.supplier_id = o.supplier_id
  WHERE i.invoice_status = 'Pending'
)
SELECT supplier_id, name AS supplier_name, count(DISTINCT invoice_id) AS invoices, min(invoice_date) AS oldest_date,
       CAST(sum(CASE WHEN age <= 30 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS days_0_30,
       CAST(sum(CASE WHEN age BETWEEN 31 AND 60 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS days_31_60,
       CAST(sum(CASE WHEN age BETWEEN 61 AND 90 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS days_61_90,
       CAST(sum(CASE WHEN age > 90 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS days_over_90
FROM b GROUP BY supplier_id, name
