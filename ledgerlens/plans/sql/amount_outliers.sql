-- Invoices whose amount lies more than four sample deviations from their vendor's mean.
WITH r AS (SELECT * FROM invoices WHERE vendor_id IS NOT NULL AND amount_usd IS NOT NULL),
s AS (
  SELECT vendor_id, avg(CAST(amount_usd AS DOUBLE)) AS m, stddev_samp(CAST(amount_usd AS DOUBLE)) AS sd
  FROM r GROUP BY vendor_id HAVING count(*) >= 30 AND stddev_samp(CAST(amount_usd AS DOUBLE)) > 0
)
SELECT r.invoice_id, r.vendor_id, r.amount_usd, (CAST(r.amount_usd AS DOUBLE) - s.m) / s.sd AS z_score
FROM r JOIN s USING (vendor_id)
WHERE abs((CAST(r.amount_usd AS DOUBLE) - s.m) / s.sd) > 4
