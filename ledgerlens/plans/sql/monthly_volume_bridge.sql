-- Monthly invoice count and value against the preceding month that has invoices.
WITH m AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         count(*) AS invoice_count,
         CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_amount
  FROM invoices GROUP BY 1
), l AS (
  SELECT *, lag(invoice_count) OVER (ORDER BY month NULLS FIRST) AS prev_month_count,
            lag(total_amount) OVER (ORDER BY month NULLS FIRST) AS prev_month_amount
  FROM m
)
SELECT month, invoice_count, total_amount, prev_month_count, prev_month_amount,
       invoice_count - prev_month_count AS count_change,
       CAST(sign(invoice_count - prev_month_count)
            * ((2000 * abs(invoice_count - prev_month_count) + prev_month_count) // (2 * prev_month_count)) AS DOUBLE) / 10 AS pct_change
FROM l
ORDER BY month NULLS FIRST
