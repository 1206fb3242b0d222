-- Pending invoices due before {as_of}, with days overdue.
SELECT invoice_id, vendor_id, platform, due_date, amount_usd,
       CAST(date_diff('day', due_date, DATE '{as_of}') AS INTEGER) AS days_overdue
FROM invoices WHERE status = 'Pending' AND due_date < DATE '{as_of}'
