-- Money in the 14-character mask 99,999,990.00; 14 '#' from 100,000,000 in absolute value.
WITH a AS (
  SELECT 'order' AS source, order_id AS id, order_total_amount AS amount FROM po_order
  UNION ALL
  SELECT 'invoice_line', invoice_line_id, invoice_amount FROM po_invoice_line
)
SELECT source, id,
       CASE WHEN amount IS NULL THEN NULL
            WHEN abs(amount) >= 100000000 THEN repeat('#', 14)
            ELSE lpad(format('{:,.2f}', amount), 14, ' ') END AS amount_text
FROM a
