-- Every ' -,' placeholder removed from the supplier address.
SELECT DISTINCT _seq, replace(NULLIF(supp_address, ''), ' -,', '') AS address
FROM po_extract WHERE NULLIF(order_ref, '') IS NOT NULL AND strpos(order_ref, '-') = 0
