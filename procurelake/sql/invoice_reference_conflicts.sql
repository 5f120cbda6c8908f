-- References whose invoice rows disagree on status or date.
SELECT invoice_reference, count(*) AS invoices, list_sort(list(DISTINCT invoice_status)) AS statuses,
       count(DISTINCT invoice_date) AS dates
FROM po_invoice GROUP BY invoice_reference
HAVING count(DISTINCT invoice_status) > 1 OR count(DISTINCT invoice_date) > 1
