-- Monthly change in invoice value split into a volume effect and an average-value effect.
WITH m AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS invoice_count,
         CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_amount
  FROM invoices WHERE invoice_date IS NOT NULL AND amount_usd IS NOT NULL GROUP BY 1
), a AS (SELECT *, CAST(total_amount AS DOUBLE) / invoice_count AS avg FROM m),
l AS (SELECT *, lag(invoice_count) OVER (ORDER BY month) AS pn, lag(total_amount) OVER (ORDER BY month) AS pt,
             lag(avg) OVER (ORDER BY month) AS pa FROM a)
SELECT month, invoice_count, total_amount,
       CAST(total_amount - pt AS DECIMAL(26,2)) AS amount_change,
       CAST(invoice_count - pn AS DOUBLE) * pa AS volume_effect,
       CAST(invoice_count AS DOUBLE) * (avg - pa) AS value_effect
FROM l
