-- Look-alike letters o, I, S repaired to 0, 1, 5, then every other non-digit deleted.
SELECT DISTINCT _seq,
  TRY_CAST(COALESCE(NULLIF(regexp_replace(translate(COALESCE(order_total_amount, ''), 'oIS', '015'), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS order_total_amount,
  TRY_CAST(COALESCE(NULLIF(regexp_replace(translate(COALESCE(order_line_amount, ''), 'oIS', '015'), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS order_line_amount,
  TRY_CAST(COALESCE(NULLIF(regexp_replace(translate(COALESCE(invoice_amount, ''), 'oIS', '015'), '[^0-9]', '', 'g'), ''), '0') AS DECIMAL(18,2)) AS invoice_amount
FROM po_extract
