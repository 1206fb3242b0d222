-- Per eligible vendor and payment quarter: payments, early payments, capture rate, discount available and taken.
WITH e AS (
  SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY vendor_id
  HAVING count(*) = 1 AND bool_and(is_discounting_eligible)
), p AS (
  SELECT i.vendor_id, CAST(date_trunc('quarter', i.paid_date) AS DATE) AS quarter, i.amount_usd,
         i.paid_date < i.due_date AS early
  FROM invoices i JOIN e ON i.vendor_id = e.vendor_id
  WHERE i.status = 'Paid' AND i.paid_date IS NOT NULL
)
SELECT vendor_id, quarter, count(*) AS paid_count, count(*) FILTER (WHERE early) AS early_count,
       CAST((2000 * count(*) FILTER (WHERE early) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS capture_rate_pct,
       CAST(round(coalesce(sum(amount_usd), 0) * 0.02, 2) AS DECIMAL(25,2)) AS discount_available,
       CAST(round(coalesce(sum(amount_usd) FILTER (WHERE early), 0) * 0.02, 2) AS DECIMAL(25,2)) AS discount_taken
FROM p GROUP BY vendor_id, quarter
