-- Header records: present reference without '-', raw supplier and order fields, empty text as NULL.
SELECT DISTINCT _seq,
       NULLIF(order_ref, '') AS order_ref, NULLIF(order_date, '') AS order_date,
       NULLIF(supplier_name, '') AS supplier_name, NULLIF(supp_contact_name, '') AS supp_contact_name,
       NULLIF(supp_address, '') AS supp_address, NULLIF(supp_contact_number, '') AS supp_contact_number,
       NULLIF(supp_email, '') AS supp_email, NULLIF(order_total_amount, '') AS order_total_amount,
       NULLIF(order_description, '') AS order_description, NULLIF(order_status, '') AS order_status
FROM po_extract
WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
