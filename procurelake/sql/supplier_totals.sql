-- Order count and exact total per supplier name, contact person and phones.
SELECT s.name, s.contact_person, s.contact_number_1, s.contact_number_2,
       count(*) AS total_orders, CAST(sum(o.order_total_amount) AS DECIMAL(28,2)) AS order_total_amount
FROM po_order o JOIN po_supplier s ON s.supplier_id = o.supplier_id
GROUP BY ALL
