-- Orders whose total equals the second-highest distinct total.
WITH a AS (
  SELECT amount FROM (SELECT DISTINCT order_total_amount AS amount FROM po_order WHERE order_total_amount IS NOT NULL)
  ORDER BY amount DESC LIMIT 1 OFFSET 1
)
SELECT order_id, order_total_amount FROM po_order WHERE order_total_amount IN (SELECT amount FROM a)
