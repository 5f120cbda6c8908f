-- Orders paired with their supplier.
SELECT o.order_id, s.supplier_id, s.name FROM po_order o JOIN po_supplier s ON s.supplier_id = o.supplier_id
