-- Approval volume, completion, mean duration and SLO compliance per approver level and month.
SELECT approver_type, CAST(date_trunc('month', submitted_date) AS DATE) AS month,
       count(*) AS processes, count(days_to_approve) AS completed,
       CASE WHEN count(days_to_approve) > 0 THEN
         CAST(sign(sum(days_to_approve)) * ((20 * abs(sum(days_to_approve)) + count(days_to_approve)) // (2 * count(days_to_approve))) AS DOUBLE) / 10
       END AS avg_days_to_approve,
       CAST((2000 * count(*) FILTER (WHERE days_to_approve <= slo_target_days) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS slo_compliance_pct
FROM approval_log GROUP BY 1, 2
