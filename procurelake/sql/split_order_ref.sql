-- Parent reference (first '-'-free run) and numeric line number (last run, spaces trimmed).
WITH l AS (
  SELECT DISTINCT _seq, order_ref FROM po_extract WHERE strpos(order_ref, '-') > 0
), r AS (
  SELECT _seq, order_ref, regexp_extract_all(order_ref, '[^-]+') AS runs FROM l
)
SELECT _seq,
       runs[1] AS parent_ref,
       CASE WHEN NOT suffix(order_ref, '-') AND regexp_full_match(trim(runs[-1], ' '), '[0-9]+')
            THEN TRY_CAST(trim(runs[-1], ' ') AS BIGINT) END AS line_number
FROM r
