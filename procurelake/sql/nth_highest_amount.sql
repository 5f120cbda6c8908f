-- Second-highest distinct order total.
SELECT amount FROM (SELECT DISTINCT order_total_amount AS amount FROM po_order WHERE order_total_amount IS NOT NULL)
ORDER BY amount DESC LIMIT 1 OFFSET 1
