-- Paid spend per region and month against the region's previous month with spend.
WITH m AS (
  SELECT region, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         CAST(sum(amount_usd) AS DECIMAL(25,2)) AS spend
  FROM invoices WHERE status = 'Paid' AND invoice_date IS NOT NULL GROUP BY 1, 2
), l AS (SELECT *, lag(spend) OVER (PARTITION BY region ORDER BY month) AS prev_spend FROM m)
SELECT region, month, spend, prev_spend, CAST(spend - prev_spend AS DECIMAL(26,2)) AS spend_change,
       CASE WHEN prev_spend <> 0 AND spend IS NOT NULL THEN
         CAST(sign(spend - prev_spend) * sign(prev_spend) * ((2000 * abs(CAST((spend - prev_spend) * 100 AS HUGEINT)) + abs(CAST(prev_spend * 100 AS HUGEINT))) // (2 * abs(CAST(prev_spend * 100 AS HUGEINT)))) AS DOUBLE) / 10
       END AS pct_change
FROM l
