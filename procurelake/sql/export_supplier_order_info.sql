-- Fixed-width lines of the supplier order report for 2022-01-01..2022-08-31, fields joined by ' | '.
WITH t AS (
  SELECT s.name, s.contact_person, s.contact_number_1 AS c1, s.contact_number_2 AS c2,
         count(*) AS n, sum(o.order_total_amount) AS total
  FROM po_order o JOIN po_supplier s ON s.supplier_id = o.supplier_id
  WHERE o.order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
  GROUP BY ALL
), f AS (
  SELECT *, regexp_replace(c1, '^0+([0-9])', '\1') AS n1, regexp_replace(c2, '^0+([0-9])', '\1') AS n2 FROM t
), p AS (
  SELECT name, contact_person, n, total,
    CASE WHEN c1 IS NULL OR NOT regexp_full_match(c1, '[0-9]+') THEN c1
         WHEN length(n1) > 8 THEN repeat('#', 10)
         WHEN length(n1) > 4 THEN lpad(substr(n1, 1, length(n1) - 4) || '-' || right(n1, 4), 10, ' ')
         ELSE lpad(n1, 10, ' ') END AS p1,
    CASE WHEN c2 IS NULL OR NOT regexp_full_match(c2, '[0-9]+') THEN c2
         WHEN length(n2) > 8 THEN repeat('#', 10)
         WHEN length(n2) > 4 THEN lpad(substr(n2, 1, length(n2) - 4) || '-' || right(n2, 4), 10, ' ')
         ELSE lpad(n2, 10, ' ') END AS p2
  FROM f
)
SELECT rpad(COALESCE(name, ''), 30, ' ') || ' | ' || rpad(COALESCE(contact_person, ''), 25, ' ')
       || ' | ' || lpad(COALESCE(p1, ''), 15, ' ') || ' | ' || lpad(COALESCE(p2, '-'), 15, ' ')
       || ' | ' || CASE WHEN n > 9999 THEN '#####' ELSE lpad(CAST(n AS VARCHAR), 5, ' ') END
       || ' | ' || lpad(CASE WHEN abs(total) >= 100000000 THEN repeat('#', 14) ELSE lpad(format('{:,.2f}', total), 14, ' ') END, 20, ' ') AS line
FROM p
