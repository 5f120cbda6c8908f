-- Groups of records with identical texts, or records delivered in more than one row.
WITH t AS (
  SELECT _seq, order_ref a1, order_date a2, supplier_name a3,
         supp_contact_name a4, supp_address a5, supp_contact_number a6,
         supp_email a7, order_total_amount a8, order_description a9,
         order_status a10, order_line_amount a11, invoice_reference a12,
         invoice_date a13, invoice_status a14, invoice_hold_reason a15,
         invoice_amount a16, invoice_description a17
  FROM po_extract
)
SELECT min(_seq) AS first_seq, count(DISTINCT _seq) AS copies, count(*) AS row_count
FROM t GROUP BY a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, a11, a12, a13, a14, a15, a16, a17
HAVING count(DISTINCT _seq) >= 2 OR count(*) > count(DISTINCT _seq)
