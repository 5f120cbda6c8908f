-- The extract under its fixed schema with empty text as NULL.
SELECT _seq, batch_no, extracted_at,
       NULLIF(order_ref,'') AS order_ref, NULLIF(order_date,'') AS order_date, NULLIF(supplier_name,'') AS supplier_name,
       NULLIF(supp_contact_name,'') AS supp_contact_name, NULLIF(supp_address,'') AS supp_address,
       NULLIF(supp_contact_number,'') AS supp_contact_number, NULLIF(supp_email,'') AS supp_email,
       NULLIF(order_total_amount,'') AS order_total_amount, NULLIF(order_description,'') AS order_description,
       NULLIF(order_status,'') AS order_status, NULLIF(order_line_amount,'') AS order_line_amount,
       NULLIF(invoice_reference,'') AS invoice_reference, NULLIF(invoice_date,'') AS invoice_date,
       NULLIF(invoice_status,'') AS invoice_status, NULLIF(invoice_hold_reason,'') AS invoice_hold_reason,
       NULLIF(invoice_amount,'') AS invoice_amount, NULLIF(invoice_description,'') AS invoice_description
FROM po_extract
