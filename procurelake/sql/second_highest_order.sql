-- Orders at the second-highest distinct total that have lines, with all their references.
WITH a AS (
  SELECT amount FROM (SELECT DISTINCT order_total_amount AS amount FROM po_order WHERE order_total_amount IS NOT NULL)
  ORDER BY amount DESC LIMIT 1 OFFSET 1
), r AS (
  SELECT o.order_id, o.order_ref, o.order_date, o.order_total_amount, o.status, s.name, i.invoice_reference
  FROM po_order o
  JOIN po_order_line ol ON ol.order_id = o.order_id
  JOIN po_supplier s ON s.supplier_id = o.supplier_id
  LEFT JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
  LEFT JOIN po_invoice i ON i.invoice_id = il.invoice_id
  WHERE o.order_total_amount IN (SELECT amount FROM a)
)
SELECT CASE WHEN regexp_full_match(substr(order_ref, 3), '[0-9]+') THEN TRY_CAST(substr(order_ref, 3) AS BIGINT) END AS order_number,
       rpad(['January','February','March','April','May','June','July','August','September','October','November','December'][month(order_date)], 9, ' ')
         || ' ' || lpad(CAST(day(order_date) AS VARCHAR), 2, '0') || ', ' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS order_date,
       upper(name) AS supplier_name,
       CASE WHEN abs(order_total_amount) >= 100000000 THEN repeat('#', 14) ELSE lpad(format('{:,.2f}', order_total_amount), 14, ' ') END AS order_total_amount,
       status AS order_status,
       string_agg(invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references
FROM r GROUP BY order_id, order_ref, order_date, order_total_amount, status, name
