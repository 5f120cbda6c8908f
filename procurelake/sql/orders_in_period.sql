-- Orders dated 2022-01-01 to 2022-08-31 inclusive.
SELECT order_id, order_date FROM po_order WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
