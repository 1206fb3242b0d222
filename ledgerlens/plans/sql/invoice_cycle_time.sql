-- Invoice-to-payment days per platform and payment quarter.
WITH p AS (
  SELECT platform, CAST(date_trunc('quarter', paid_date) AS DATE) AS quarter,
         date_diff('day', invoice_date, paid_date) AS days
  FROM invoices WHERE status = 'Paid' AND invoice_date IS NOT NULL AND paid_date IS NOT NULL
)
SELECT platform, quarter, count(*) AS payments,
       CAST(sign(sum(days)) * ((20 * abs(sum(days)) + count(*)) // (2 * count(*))) AS DOUBLE) / 10 AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM p GROUP BY platform, quarter
