-- Invoice ids held by two or more rows, plus the NULL id; distinct whole rows among them.
WITH r AS (SELECT DISTINCT * FROM invoices),
c AS (SELECT invoice_id, count(*) AS copies FROM invoices GROUP BY invoice_id),
d AS (SELECT invoice_id, count(*) AS distinct_rows FROM r GROUP BY invoice_id)
SELECT c.invoice_id, c.copies, d.distinct_rows
FROM c JOIN d ON c.invoice_id IS NOT DISTINCT FROM d.invoice_id
WHERE c.copies >= 2 OR c.invoice_id IS NULL
