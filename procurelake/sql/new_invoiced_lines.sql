-- Invoiced line records with no loaded line of the same key billed under the same reference.
WITH l AS (
  SELECT DISTINCT _seq, order_ref, NULLIF(order_description, '') AS descr, order_line_amount, NULLIF(invoice_reference, '') AS ref
  FROM po_extract WHERE strpos(order_ref, '-') > 0
), o AS (
  SELECT order_ref, count(*) AS n, max(order_id) AS id FROM po_order GROUP BY order_ref
), k AS (
  SELECT l._seq, l.ref, CASE WHEN o.n = 1 THEN o.id END AS order_id,
         CASE WHEN NOT suffix(l.order_ref, '-') AND regexp_full_match(trim(regexp_extract_all(l.order_ref, '[^-]+')[-1], ' '), '[0-9]+')
              THEN TRY_CAST(trim(regexp_extract_all(l.order_ref, '[^-]+')[-1], ' ') AS BIGINT) END AS line_number,
         l.descr,
         TRY_CAST(COALESCE(NULLIF(regexp_replace(COALESCE(l.order_line_amount, ''), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS amount
  FROM l LEFT JOIN o ON o.order_ref = regexp_extract_all(l.order_ref, '[^-]+')[1]
  WHERE l.ref IS NOT NULL
), billed AS (
  SELECT ol.order_id, ol.order_line_number, ol.order_line_description, ol.order_line_amount, i.invoice_reference
  FROM po_order_line ol JOIN po_invoice_line il ON il.order_line_id = ol.order_line_id
  JOIN po_invoice i ON i.invoice_id = il.invoice_id
)
SELECT _seq FROM k
WHERE NOT EXISTS (
  SELECT 1 FROM billed b
  WHERE b.order_id = k.order_id AND b.order_line_number = k.line_number
    AND b.order_line_description = k.descr AND b.order_line_amount = k.amount AND b.invoice_reference = k.ref
)
