-- Month period 'JAN-2022' and long date 'January   10, 2022', independent of locale.
WITH m AS (
  SELECT order_id, order_date,
         ['January','February','March','April','May','June','July','August','September','October','November','December'][month(order_date)] AS mon
  FROM po_order
)
SELECT order_id,
       upper(substr(mon, 1, 3)) || '-' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS order_period,
       rpad(mon, 9, ' ') || ' ' || lpad(CAST(day(order_date) AS VARCHAR), 2, '0') || ', ' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS order_date_long
FROM m
