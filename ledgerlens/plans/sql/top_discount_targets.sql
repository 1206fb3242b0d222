-- The ten largest discount-eligible vendor groups by paid spend, ties at the cut kept.
WITH p AS (
  SELECT v.vendor_name, v.category, v.region, v.is_discounting_eligible, v.payment_terms_days,
         i.invoice_id, i.amount_usd
  FROM invoices i JOIN vendor_master v ON i.vendor_id = v.vendor_id WHERE i.status = 'Paid'
), g AS (
  SELECT vendor_name, category, region, is_discounting_eligible, payment_terms_days,
         count(invoice_id) AS invoice_count, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_spend_usd
  FROM p GROUP BY vendor_name, category, region, is_discounting_eligible, payment_terms_days
), t AS (SELECT CAST(sum(total_spend_usd) * 100 AS HUGEINT) AS total_c FROM g),
r AS (
  SELECT g.*,
         CASE WHEN t.total_c <> 0 AND total_spend_usd IS NOT NULL THEN
           CAST(sign(total_spend_usd) * sign(t.total_c) * ((20000 * abs(CAST(total_spend_usd * 100 AS HUGEINT)) + abs(t.total_c)) // (2 * abs(t.total_c))) AS DOUBLE) / 100
         END AS spend_share_pct,
         CAST(rank() OVER (ORDER BY total_spend_usd DESC NULLS LAST) AS INTEGER) AS spend_rank
  FROM g, t WHERE is_discounting_eligible
)
SELECT vendor_name, category, region, payment_terms_days, invoice_count, total_spend_usd,
       spend_share_pct, spend_rank, CAST(round(total_spend_usd * 0.02, 2) AS DECIMAL(25,2)) AS potential_2pct_saving
FROM r WHERE spend_rank <= 10
