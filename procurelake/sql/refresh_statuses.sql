-- Loaded orders, lines and invoices whose latest matching record has another status that fits.
WITH h AS (
  SELECT DISTINCT _seq, order_ref, order_status FROM po_extract
  WHERE order_ref <> '' AND strpos(order_ref, '-') = 0 AND length(order_status) BETWEEN 1 AND 50
), l AS (
  SELECT DISTINCT _seq, order_ref, NULLIF(order_description, '') AS descr, order_line_amount, order_status,
         NULLIF(invoice_reference, '') AS ref, invoice_status
  FROM po_extract WHERE strpos(order_ref, '-') > 0
), o AS (
  SELECT order_ref, max(order_id) AS id FROM po_order GROUP BY order_ref HAVING count(*) = 1
), k AS (
  SELECT l.*, o.id AS order_id,
         CASE WHEN NOT suffix(l.order_ref, '-') AND regexp_full_match(trim(regexp_extract_all(l.order_ref, '[^-]+')[-1], ' '), '[0-9]+')
              THEN TRY_CAST(trim(regexp_extract_all(l.order_ref, '[^-]+')[-1], ' ') AS BIGINT) END AS line_number,
         TRY_CAST(COALESCE(NULLIF(regexp_replace(COALESCE(order_line_amount, ''), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS amount
  FROM l JOIN o ON o.order_ref = regexp_extract_all(l.order_ref, '[^-]+')[1]
), m AS (
  SELECT k.*, ol.order_line_id, ol.order_line_status FROM k JOIN po_order_line ol
    ON ol.order_id = k.order_id AND ol.order_line_number = k.line_number
   AND ol.order_line_description = k.descr AND ol.order_line_amount = k.amount
), found AS (
  SELECT 'orders' AS table_name, order_id AS id, status AS old_status, order_status AS new_status, _seq
  FROM po_order JOIN h USING (order_ref)
  UNION ALL
  SELECT 'order_line', order_line_id, order_line_status, order_status, _seq FROM m
  WHERE length(order_status) BETWEEN 1 AND 10
  UNION ALL
  SELECT 'invoice', i.invoice_id, i.invoice_status, m.invoice_status, m._seq
  FROM m JOIN po_invoice_line il USING (order_line_id)
  JOIN po_invoice i ON i.invoice_id = il.invoice_id AND i.invoice_reference = m.ref
  WHERE length(m.invoice_status) BETWEEN 1 AND 10
), latest AS (
  SELECT DISTINCT * FROM found QUALIFY rank() OVER (PARTITION BY table_name, id ORDER BY _seq DESC) = 1
)
SELECT * FROM latest WHERE old_status IS DISTINCT FROM new_status
