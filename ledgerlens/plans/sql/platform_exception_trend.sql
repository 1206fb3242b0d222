-- Monthly exception rate per platform and its change against the platform's previous month.
WITH m AS (
  SELECT platform, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS total_invoices,
         count(*) FILTER (WHERE status IN ('Disputed', 'Rejected')) AS exceptions
  FROM invoices WHERE invoice_date IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, CAST((2000 * exceptions + total_invoices) // (2 * total_invoices) AS DOUBLE) / 10 AS exception_rate_pct FROM m),
l AS (SELECT *, lag(exception_rate_pct) OVER (PARTITION BY platform ORDER BY month) AS prev_rate_pct FROM r)
SELECT platform, month, total_invoices, exceptions, exception_rate_pct, prev_rate_pct,
       round(exception_rate_pct - prev_rate_pct, 1) AS change_pts
FROM l
