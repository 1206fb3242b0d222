-- Vendor ids holding at least one percent of all invoice rows, with exact row counts.
SELECT vendor_id, count(*) AS estimated_rows FROM invoices WHERE vendor_id IS NOT NULL
GROUP BY vendor_id HAVING count(*) * 100 >= (SELECT count(*) FROM invoices)
