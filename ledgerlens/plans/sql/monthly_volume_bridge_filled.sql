-- Monthly invoice bridge over every calendar month from the first to the last invoice month.
WITH m AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS n,
         CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_amount
  FROM invoices WHERE invoice_date IS NOT NULL GROUP BY 1
), c AS (
  SELECT CAST(d AS DATE) AS month FROM range((SELECT min(month) FROM m), (SELECT max(month) FROM m) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)
), f AS (
  SELECT c.month, coalesce(m.n, 0) AS invoice_count, m.total_amount FROM c LEFT JOIN m USING (month)
), l AS (
  SELECT *, lag(invoice_count) OVER (ORDER BY month) AS prev_month_count,
            lag(total_amount) OVER (ORDER BY month) AS prev_month_amount FROM f
)
SELECT month, CAST(invoice_count AS BIGINT) AS invoice_count, total_amount,
       CAST(prev_month_count AS BIGINT) AS prev_month_count, prev_month_amount,
       CAST(invoice_count - prev_month_count AS BIGINT) AS count_change,
       CASE WHEN prev_month_count <> 0 THEN
         CAST(sign(invoice_count - prev_month_count) * ((2000 * abs(invoice_count - prev_month_count) + prev_month_count) // (2 * prev_month_count)) AS DOUBLE) / 10
       END AS pct_change
FROM l
