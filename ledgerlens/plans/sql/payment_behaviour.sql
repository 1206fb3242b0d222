-- Days to pay, payment-weighted terms and early-payment rate per vendor segment.
WITH p AS (
  SELECT v.category, v.region, v.is_discounting_eligible, v.payment_terms_days,
         i.paid_date, i.invoice_date, i.due_date,
         date_diff('day', i.invoice_date, i.paid_date) AS days
  FROM invoices i JOIN vendor_master v ON i.vendor_id = v.vendor_id
  WHERE i.status = 'Paid' AND i.paid_date IS NOT NULL
)
SELECT category, region, is_discounting_eligible,
       count(*) AS payment_count,
       CASE WHEN count(days) > 0 THEN
         CAST(sign(sum(days)) * ((20 * abs(sum(days)) + count(days)) // (2 * count(days))) AS DOUBLE) / 10
       END AS avg_days_to_pay,
       CASE WHEN count(payment_terms_days) > 0 THEN
         CAST(sign(sum(payment_terms_days)) * ((2 * abs(sum(payment_terms_days)) + count(payment_terms_days)) // (2 * count(payment_terms_days))) AS DOUBLE)
       END AS avg_terms_days,
       CAST((2000 * count(*) FILTER (WHERE paid_date < due_date) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS early_payment_rate_pct
FROM p
GROUP BY category, region, is_discounting_eligible
ORDER BY avg_days_to_pay NULLS FIRST
