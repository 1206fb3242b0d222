-- Payments without an approval, with an open one, or made before it.
WITH a AS (
  SELECT p.invoice_id, count(DISTINCT l.process_id) AS approvals, min(l.submitted_date) AS submitted_date,
         CASE WHEN count(DISTINCT l.process_id) = count(DISTINCT l.process_id) FILTER (WHERE l.approved_date IS NOT NULL)
              THEN max(l.approved_date) END AS approved_date,
         bool_and(coalesce(l.days_to_approve <= l.slo_target_days, false)) AS slo_met
  FROM approval_invoices p JOIN approval_log l ON l.process_id = p.process_id
  WHERE p.invoice_id IS NOT NULL GROUP BY p.invoice_id
)
SELECT * FROM (
  SELECT i.invoice_id, i.vendor_id, i.amount_usd, i.paid_date, a.approved_date,
         CASE WHEN a.invoice_id IS NULL THEN 'no_approval' WHEN a.approved_date IS NULL THEN 'approval_open'
              WHEN i.paid_date < a.approved_date THEN 'paid_before_approval' END AS finding
  FROM invoices i LEFT JOIN a ON a.invoice_id = i.invoice_id
  WHERE i.status = 'Paid' AND i.paid_date IS NOT NULL
) WHERE finding IS NOT NULL
