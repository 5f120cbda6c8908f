-- Every non-digit deleted; no digits gives 0; too large for decimal(18,2) gives NULL.
SELECT DISTINCT _seq,
  TRY_CAST(COALESCE(NULLIF(regexp_replace(COALESCE(order_total_amount, ''), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS order_total_amount,
  TRY_CAST(COALESCE(NULLIF(regexp_replace(COALESCE(order_line_amount, ''), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS order_line_amount,
  TRY_CAST(COALESCE(NULLIF(regexp_replace(COALESCE(invoice_amount, ''), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS invoice_amount
FROM po_extract
