-- Approval rows with a unique process id and allowed codes, with the derived SLO-met flag.
SELECT a.process_id, a.region, a.platform, a.submitted_date, a.approved_date, a.days_to_approve, a.slo_target_days,
       coalesce(a.days_to_approve <= a.slo_target_days, false) AS slo_met, a.approver_type
FROM approval_log a JOIN (SELECT process_id, count(*) AS n FROM approval_log WHERE process_id IS NOT NULL GROUP BY 1) c ON a.process_id = c.process_id
WHERE c.n = 1 AND length(a.process_id) <= 15
  AND coalesce(a.region IN ('APAC','EMEA','AMER'), true)
  AND coalesce(a.platform IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other'), true)
  AND coalesce(a.approver_type IN ('Manager','Director','VP','MD'), true)
