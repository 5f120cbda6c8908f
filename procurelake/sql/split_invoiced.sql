-- Line records marked invoiced when they carry a non-empty invoice reference.
SELECT DISTINCT _seq, NULLIF(invoice_reference, '') IS NOT NULL AS invoiced
FROM po_extract
WHERE strpos(order_ref, '-') > 0
