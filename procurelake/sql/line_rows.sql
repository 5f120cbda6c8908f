-- Line records: reference containing '-', raw line and invoice fields, empty text as NULL.
SELECT DISTINCT _seq,
       NULLIF(order_ref, '') AS order_ref, NULLIF(order_description, '') AS order_description,
       NULLIF(order_status, '') AS order_status, NULLIF(order_line_amount, '') AS order_line_amount,
       NULLIF(invoice_reference, '') AS invoice_reference, NULLIF(invoice_date, '') AS invoice_date,
       NULLIF(invoice_status, '') AS invoice_status, NULLIF(invoice_hold_reason, '') AS invoice_hold_reason,
       NULLIF(invoice_amount, '') AS invoice_amount, NULLIF(invoice_description, '') AS invoice_description
FROM po_extract
WHERE strpos(order_ref, '-') > 0
