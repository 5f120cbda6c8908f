-- Digits-only phones right-aligned in 10 with '-' before the last four; 10 '#' from 9 digits.
WITH p AS (
  SELECT supplier_id, contact_number_1 AS c1, contact_number_2 AS c2 FROM po_supplier
), f AS (
  SELECT supplier_id, c1, c2,
         regexp_replace(c1, '^0+([0-9])', '\1') AS n1, regexp_replace(c2, '^0+([0-9])', '\1') AS n2
  FROM p
)
SELECT supplier_id,
  CASE WHEN c1 IS NULL OR NOT regexp_full_match(c1, '[0-9]+') THEN c1
       WHEN length(n1) > 8 THEN repeat('#', 10)
       WHEN length(n1) > 4 THEN lpad(substr(n1, 1, length(n1) - 4) || '-' || right(n1, 4), 10, ' ')
       ELSE lpad(n1, 10, ' ') END AS contact_no_1,
  CASE WHEN c2 IS NULL OR NOT regexp_full_match(c2, '[0-9]+') THEN c2
       WHEN length(n2) > 8 THEN repeat('#', 10)
       WHEN length(n2) > 4 THEN lpad(substr(n2, 1, length(n2) - 4) || '-' || right(n2, 4), 10, ' ')
       ELSE lpad(n2, 10, ' ') END AS contact_no_2
FROM f
