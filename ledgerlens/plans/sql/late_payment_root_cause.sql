-- Late payments per platform and approval outcome.
WITH a AS (
  SELECT p.invoice_id, count(DISTINCT l.process_id) AS approvals, min(l.submitted_date) AS submitted_date,
         CASE WHEN count(DISTINCT l.process_id) = count(DISTINCT l.process_id) FILTER (WHERE l.approved_date IS NOT NULL)
              THEN max(l.approved_date) END AS approved_date,
         bool_and(coalesce(l.days_to_approve <= l.slo_target_days, false)) AS slo_met
  FROM approval_invoices p JOIN approval_log l ON l.process_id = p.process_id
  WHERE p.invoice_id IS NOT NULL GROUP BY p.invoice_id
), p AS (
  SELECT i.platform, i.amount_usd, i.paid_date - i.due_date AS days,
         CASE WHEN a.invoice_id IS NULL THEN 'none' WHEN a.slo_met THEN 'met' ELSE 'breached' END AS approval_outcome
  FROM invoices i LEFT JOIN a ON a.invoice_id = i.invoice_id
  WHERE i.status = 'Paid' AND i.paid_date IS NOT NULL AND i.due_date IS NOT NULL
)
SELECT platform, approval_outcome, count(*) AS payments, count(*) FILTER (WHERE days > 0) AS late_payments,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE days > 0), 0) AS DECIMAL(25,2)) AS late_amount,
       round(100.0 * count(*) FILTER (WHERE days > 0) / count(*), 1) AS late_rate_pct,
       round(avg(days) FILTER (WHERE days > 0), 1) AS avg_days_late
FROM p GROUP BY platform, approval_outcome
