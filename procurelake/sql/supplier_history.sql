-- After each delivery, the latest header record so far gives a name its values; each change is one version.
WITH h AS (
  SELECT DISTINCT _seq, batch_no, NULLIF(trim(supplier_name, ' '), '') AS name,
         replace(NULLIF(supp_address, ''), ' -,', '') AS address,
         regexp_extract_all(replace(NULLIF(supp_contact_number, ''), ' ', ''), '[^,.]+') AS phones,
         NULLIF(supp_contact_name, '') AS contact_person, NULLIF(supp_email, '') AS email_address
  FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
), runs AS (SELECT DISTINCT batch_no AS run FROM po_extract),
states AS (
  SELECT run, name, _seq, address, phones[1] AS contact_number_1, phones[2] AS contact_number_2, contact_person, email_address
  FROM runs JOIN h ON h.batch_no <= run WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, name ORDER BY _seq DESC) = 1
  UNION ALL
  SELECT NULL, name, NULL, address, contact_number_1, contact_number_2, contact_person, email_address FROM po_supplier
), attributes AS (
  SELECT run, name, _seq, 'address' AS attribute, address AS value FROM states
  UNION ALL SELECT run, name, _seq, 'contact_number_1', contact_number_1 FROM states
  UNION ALL SELECT run, name, _seq, 'contact_number_2', contact_number_2 FROM states
  UNION ALL SELECT run, name, _seq, 'contact_person', contact_person FROM states
  UNION ALL SELECT run, name, _seq, 'email_address', email_address FROM states
), changes AS (
  SELECT * FROM attributes
  WINDOW w AS (PARTITION BY name, attribute ORDER BY run NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT name, attribute, row_number() OVER (PARTITION BY name, attribute ORDER BY run NULLS FIRST) AS version,
       value, run AS batch_no, _seq
FROM changes
