-- Disputed, rejected and overdue counts and exception rate per platform as of {as_of}.
SELECT platform,
       count(*) AS total_invoices,
       count(*) FILTER (WHERE status = 'Disputed') AS disputed_count,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected_count,
       count(*) FILTER (WHERE status = 'Pending' AND due_date < DATE '{as_of}') AS overdue_count,
       CAST((2000 * count(*) FILTER (WHERE status IN ('Disputed', 'Rejected')) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS exception_rate_pct
FROM invoices
GROUP BY platform
ORDER BY exception_rate_pct DESC
