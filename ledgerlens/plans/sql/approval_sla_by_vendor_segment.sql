-- Approval events counted once for each vendor category their invoices lead to.
WITH s AS (
  SELECT DISTINCT p.process_id, v.category
  FROM approval_invoices p JOIN invoices i ON i.invoice_id = p.invoice_id JOIN vendor_master v ON v.vendor_id = i.vendor_id
)
SELECT s.category, count(*) AS total_processes,
       count(*) FILTER (WHERE l.days_to_approve <= l.slo_target_days) AS slo_met_count,
       round(100.0 * count(*) FILTER (WHERE l.days_to_approve <= l.slo_target_days) / count(*), 1) AS slo_compliance_pct,
       round(avg(l.days_to_approve), 1) AS avg_days_to_approve
FROM s JOIN approval_log l ON l.process_id = s.process_id GROUP BY s.category
