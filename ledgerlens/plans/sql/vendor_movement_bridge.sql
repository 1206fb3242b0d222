-- Vendors' invoice value in each month against the latest earlier month with invoices.
WITH v AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS m, vendor_id, sum(coalesce(amount_usd, 0)) AS amount
  FROM invoices WHERE invoice_date IS NOT NULL GROUP BY ALL
), t AS (
  SELECT m AS month, lag(m) OVER (ORDER BY m) AS earlier FROM (SELECT DISTINCT m FROM v)
), b AS (SELECT t.month, v.vendor_id, v.amount FROM t JOIN v ON v.m = t.earlier
), n AS (SELECT t.month, v.vendor_id, v.amount FROM t JOIN v ON v.m = t.month WHERE t.earlier IS NOT NULL
), j AS (
  SELECT coalesce(n.month, b.month) AS month, b.amount AS before, n.amount AS after
  FROM b FULL JOIN n ON n.month = b.month AND n.vendor_id IS NOT DISTINCT FROM b.vendor_id
), s AS (
  SELECT month, CASE WHEN before IS NULL THEN 'started' WHEN after IS NULL THEN 'stopped' WHEN after > before THEN 'grew'
                     WHEN after < before THEN 'shrank' ELSE 'unchanged' END AS movement,
         count(*) AS vendors, CAST(coalesce(sum(before), 0) AS DECIMAL(25,2)) AS prev_amount,
         CAST(coalesce(sum(after), 0) AS DECIMAL(25,2)) AS amount
  FROM j GROUP BY ALL
)
SELECT *, CAST(amount - prev_amount AS DECIMAL(26,2)) AS amount_change,
       CASE WHEN prev_amount <> 0 THEN round(100.0 * (amount - prev_amount) / prev_amount, 1) END AS pct_change
FROM s
