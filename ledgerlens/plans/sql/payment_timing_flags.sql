-- Per vendor segment, payments dated before their invoice and payments after the vendor's terms.
WITH p AS (
  SELECT v.category, v.region, v.is_discounting_eligible, v.payment_terms_days,
         date_diff('day', i.invoice_date, i.paid_date) AS days
  FROM invoices i JOIN vendor_master v ON i.vendor_id = v.vendor_id
  WHERE i.status = 'Paid' AND i.paid_date IS NOT NULL
)
SELECT category, region, is_discounting_eligible, count(*) AS payment_count,
       count(*) FILTER (WHERE days < 0) AS negative_days_count,
       count(*) FILTER (WHERE days > payment_terms_days) AS paid_late_count
FROM p GROUP BY category, region, is_discounting_eligible
