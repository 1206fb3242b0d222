-- Every invoice row with the dates of its approvals and the days each stage takes.
WITH a AS (
  SELECT p.invoice_id, count(DISTINCT l.process_id) AS approvals, min(l.submitted_date) AS submitted_date,
         CASE WHEN count(DISTINCT l.process_id) = count(DISTINCT l.process_id) FILTER (WHERE l.approved_date IS NOT NULL)
              THEN max(l.approved_date) END AS approved_date,
         bool_and(coalesce(l.days_to_approve <= l.slo_target_days, false)) AS slo_met
  FROM approval_invoices p JOIN approval_log l ON l.process_id = p.process_id
  WHERE p.invoice_id IS NOT NULL GROUP BY p.invoice_id
)
SELECT i.invoice_id, i.status, i.invoice_date, a.submitted_date, a.approved_date, i.paid_date,
       coalesce(a.approvals, 0) AS approvals,
       a.submitted_date - i.invoice_date AS days_to_submit,
       a.approved_date - a.submitted_date AS days_in_approval,
       i.paid_date - a.approved_date AS days_to_pay
FROM invoices i LEFT JOIN a ON a.invoice_id = i.invoice_id
