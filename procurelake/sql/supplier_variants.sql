-- Per trimmed name: raw variants, header records and the winning record.
WITH h AS (
  SELECT DISTINCT _seq, NULLIF(supplier_name, '') AS supplier_name, NULLIF(supp_address, '') AS supp_address,
         NULLIF(supp_contact_name, '') AS supp_contact_name, NULLIF(supp_contact_number, '') AS supp_contact_number,
         NULLIF(supp_email, '') AS supp_email
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
), v AS (
  SELECT NULLIF(trim(supplier_name, ' '), '') AS name, supplier_name, supp_address, supp_contact_name,
         supp_contact_number, supp_email, count(*) AS n, max(_seq) AS last
  FROM h GROUP BY ALL
)
SELECT name, count(*) AS variants, sum(n) AS records, max(last) AS winning_seq
FROM v WHERE name IS NOT NULL GROUP BY name
