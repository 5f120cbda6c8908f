-- Fixed-width lines of the order and invoice summary, fields joined by ' | '.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(substr(o.order_ref, 3), '[0-9]+') THEN TRY_CAST(substr(o.order_ref, 3) AS BIGINT) END AS order_number,
         upper(substr(['January','February','March','April','May','June','July','August','September','October','November','December'][month(o.order_date)], 1, 3))
           || '-' || lpad(CAST(year(o.order_date) AS VARCHAR), 4, '0') AS order_period,
         array_to_string(list_transform(regexp_extract_all(s.name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                        lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS supplier_name,
         CASE WHEN abs(o.order_total_amount) >= 100000000 THEN repeat('#', 14) ELSE lpad(format('{:,.2f}', o.order_total_amount), 14, ' ') END AS order_total_amount,
         o.status AS order_status,
         i.invoice_reference,
         CASE WHEN il.invoice_amount IS NULL THEN NULL
              WHEN abs(il.invoice_amount) >= 100000000 THEN repeat('#', 14) ELSE lpad(format('{:,.2f}', il.invoice_amount), 14, ' ') END AS invoice_total_amount,
         i.invoice_status,
         CASE WHEN i.invoice_status IS NULL THEN 'To verify' WHEN i.invoice_status = 'Pending' THEN 'To follow up' ELSE 'OK' END AS action
  FROM po_order o
  JOIN po_order_line ol ON ol.order_id = o.order_id
  JOIN po_supplier s ON s.supplier_id = o.supplier_id
  LEFT JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
  LEFT JOIN po_invoice i ON i.invoice_id = il.invoice_id
)
SELECT lpad(COALESCE(CAST(order_number AS VARCHAR), ''), 12, ' ') || ' | ' || rpad(COALESCE(order_period, ''), 15, ' ')
       || ' | ' || rpad(COALESCE(supplier_name, ''), 30, ' ') || ' | ' || lpad(COALESCE(order_total_amount, ''), 20, ' ')
       || ' | ' || rpad(COALESCE(order_status, ''), 15, ' ') || ' | ' || rpad(COALESCE(invoice_reference, '-'), 20, ' ')
       || ' | ' || lpad(COALESCE(invoice_total_amount, '-'), 20, ' ') || ' | ' || rpad(COALESCE(invoice_status, '-'), 20, ' ')
       || ' | ' || rpad(action, 20, ' ') AS line
FROM r
