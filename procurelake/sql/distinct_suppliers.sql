-- Distinct raw supplier variants of the header records.
WITH h AS (
  SELECT DISTINCT _seq, NULLIF(supplier_name, '') AS supplier_name, NULLIF(supp_address, '') AS supp_address,
         NULLIF(supp_contact_name, '') AS supp_contact_name, NULLIF(supp_contact_number, '') AS supp_contact_number,
         NULLIF(supp_email, '') AS supp_email
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
)
SELECT supplier_name, supp_address, supp_contact_name, supp_contact_number, supp_email,
       max(_seq) AS last_seq, count(*) AS records
FROM h GROUP BY ALL
