-- Payables per region at the start and end of each month, and what moved them.
WITH u AS (
  SELECT region, invoice_date, paid_date, coalesce(amount_usd, 0) AS amount FROM invoices
  WHERE invoice_date IS NOT NULL AND (status IS NULL OR status <> 'Rejected')
), g AS (
  SELECT r.region, CAST(m AS DATE) AS month
  FROM (SELECT DISTINCT region FROM u) r, range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
)
SELECT g.region, g.month,
       CAST(coalesce(sum(amount) FILTER (WHERE invoice_date < month AND (paid_date IS NULL OR paid_date >= month)), 0) AS DECIMAL(25,2)) AS opening_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE date_trunc('month', invoice_date) = month), 0) AS DECIMAL(25,2)) AS invoiced_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE paid_date IS NOT NULL AND date_trunc('month', greatest(invoice_date, paid_date)) = month), 0) AS DECIMAL(25,2)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE invoice_date <= last_day(month) AND (paid_date IS NULL OR paid_date > last_day(month))), 0) AS DECIMAL(25,2)) AS closing_amount
FROM g JOIN u ON u.region IS NOT DISTINCT FROM g.region GROUP BY g.region, g.month
