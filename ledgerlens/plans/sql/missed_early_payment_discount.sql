-- Per discount-eligible vendor, paid invoices not paid before their due date and the 2% missed.
WITH e AS (
  SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY vendor_id
  HAVING count(*) = 1 AND bool_and(is_discounting_eligible)
), p AS (
  SELECT i.*, (i.due_date IS NULL OR i.due_date <= i.paid_date) AS missed
  FROM invoices i JOIN e ON i.vendor_id = e.vendor_id
  WHERE i.status = 'Paid' AND i.paid_date IS NOT NULL
)
SELECT vendor_id, count(*) AS paid_count, count(*) FILTER (WHERE missed) AS missed_count,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE missed), 0) AS DECIMAL(25,2)) AS missed_amount,
       CAST(round(coalesce(sum(amount_usd) FILTER (WHERE missed), 0) * 0.02, 2) AS DECIMAL(25,2)) AS missed_saving
FROM p GROUP BY vendor_id
