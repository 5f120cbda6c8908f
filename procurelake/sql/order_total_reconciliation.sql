-- Each order's total against the sums of its lines and of what was invoiced against them.
WITH lt AS (SELECT order_id, sum(order_line_amount) AS t FROM po_order_line GROUP BY order_id),
it AS (
  SELECT ol.order_id, sum(il.invoice_amount) AS t
  FROM po_invoice_line il JOIN po_order_line ol ON ol.order_line_id = il.order_line_id GROUP BY ol.order_id
)
SELECT o.order_id, o.order_total_amount,
       CAST(COALESCE(lt.t, 0) AS DECIMAL(28,2)) AS line_total,
       CAST(COALESCE(it.t, 0) AS DECIMAL(28,2)) AS invoiced_total,
       o.order_total_amount = CAST(COALESCE(lt.t, 0) AS DECIMAL(28,2)) AS lines_match
FROM po_order o LEFT JOIN lt ON lt.order_id = o.order_id LEFT JOIN it ON it.order_id = o.order_id
