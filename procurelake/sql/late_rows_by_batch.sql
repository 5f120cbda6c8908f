-- Per delivery: rows, late rows, and lines arriving after or before their first header.
WITH b AS (SELECT batch_no, count(*) AS row_count, max(extracted_at) AS latest FROM po_extract GROUP BY batch_no),
e AS (SELECT batch_no, row_count, max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM b),
late AS (
  SELECT x.batch_no, count(*) FILTER (WHERE x.extracted_at < e.prev) AS late_rows
  FROM po_extract x JOIN e ON e.batch_no = x.batch_no GROUP BY x.batch_no
),
r AS (SELECT DISTINCT _seq, batch_no, NULLIF(order_ref, '') AS order_ref FROM po_extract),
hb AS (SELECT order_ref, min(batch_no) AS hb FROM r WHERE order_ref IS NOT NULL AND strpos(order_ref, '-') = 0 GROUP BY order_ref),
lp AS (
  SELECT r.batch_no, hb.hb FROM r JOIN hb ON hb.order_ref = regexp_extract_all(r.order_ref, '[^-]+')[1]
  WHERE strpos(r.order_ref, '-') > 0
),
lc AS (
  SELECT batch_no, count(*) FILTER (WHERE hb < batch_no) AS after_h, count(*) FILTER (WHERE hb > batch_no) AS before_h
  FROM lp GROUP BY batch_no
)
SELECT e.batch_no, e.row_count, COALESCE(late.late_rows, 0) AS late_rows,
       COALESCE(lc.after_h, 0) AS lines_after_header, COALESCE(lc.before_h, 0) AS lines_before_header
FROM e LEFT JOIN late ON late.batch_no = e.batch_no LEFT JOIN lc ON lc.batch_no = e.batch_no
