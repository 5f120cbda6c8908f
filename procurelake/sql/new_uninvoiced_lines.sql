-- Uninvoiced line records whose four-part key matches no loaded line.
WITH l AS (
  SELECT DISTINCT _seq, order_ref, NULLIF(order_description, '') AS descr, order_line_amount, NULLIF(invoice_reference, '') AS ref
  FROM po_extract WHERE strpos(order_ref, '-') > 0
), o AS (
  SELECT order_ref, count(*) AS n, max(order_id) AS id FROM po_order GROUP BY order_ref
), k AS (
  SELECT l._seq, CASE WHEN o.n = 1 THEN o.id END AS order_id,
         CASE WHEN NOT suffix(l.order_ref, '-') AND regexp_full_match(trim(regexp_extract_all(l.order_ref, '[^-]+')[-1], ' '), '[0-9]+')
              THEN TRY_CAST(trim(regexp_extract_all(l.order_ref, '[^-]+')[-1], ' ') AS BIGINT) END AS line_number,
         l.descr,
         TRY_CAST(COALESCE(NULLIF(regexp_replace(COALESCE(l.order_line_amount, ''), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS amount
  FROM l LEFT JOIN o ON o.order_ref = regexp_extract_all(l.order_ref, '[^-]+')[1]
  WHERE l.ref IS NULL
)
SELECT _seq FROM k
WHERE NOT EXISTS (
  SELECT 1 FROM po_order_line ol
  WHERE ol.order_id = k.order_id AND ol.order_line_number = k.line_number
    AND ol.order_line_description = k.descr AND ol.order_line_amount = k.amount
)
