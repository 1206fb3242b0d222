-- Per invoice region and month end from {start} to {end}: open balance, purchases and days payable outstanding.
WITH m AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM range(DATE_TRUNC('month', DATE '{start}'), DATE_TRUNC('month', DATE '{end}') + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)
), m2 AS (SELECT * FROM m WHERE month_end BETWEEN DATE '{start}' AND DATE '{end}'),
r AS (
  SELECT DISTINCT region FROM invoices i
  WHERE invoice_date IS NOT NULL AND (status IS NULL OR status <> 'Rejected')
    AND last_day(invoice_date) <= (SELECT max(month_end) FROM m2)
), g AS (
  SELECT r.region, m2.month_end,
    (SELECT coalesce(sum(amount_usd), 0) FROM invoices i
      WHERE i.region IS NOT DISTINCT FROM r.region AND i.invoice_date <= m2.month_end
        AND (i.status IS NULL OR i.status <> 'Rejected')
        AND (i.paid_date IS NULL OR i.paid_date > m2.month_end)) AS open_amount,
    (SELECT coalesce(sum(amount_usd), 0) FROM invoices i
      WHERE i.region IS NOT DISTINCT FROM r.region AND last_day(i.invoice_date) = m2.month_end
        AND (i.status IS NULL OR i.status <> 'Rejected')) AS purchases
  FROM r, m2
)
SELECT region, month_end, CAST(open_amount AS DECIMAL(25,2)) AS open_amount,
       CAST(purchases AS DECIMAL(25,2)) AS purchases,
       CASE WHEN purchases > 0 THEN
         CAST(sign(open_amount) * ((20 * abs(CAST(open_amount * 100 AS HUGEINT)) * day(month_end) + CAST(purchases * 100 AS HUGEINT))
              // (2 * CAST(purchases * 100 AS HUGEINT))) AS DOUBLE) / 10
       END AS dpo_days
FROM g
