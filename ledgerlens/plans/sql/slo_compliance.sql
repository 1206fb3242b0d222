-- SLO compliance and mean approval days by region and submission month, rounded half away from zero.
SELECT region,
       CAST(date_trunc('month', submitted_date) AS DATE) AS month,
       count(*) AS total_processes,
       count(*) FILTER (WHERE days_to_approve <= slo_target_days) AS slo_met_count,
       CAST((2000 * count(*) FILTER (WHERE days_to_approve <= slo_target_days) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS slo_compliance_pct,
       CASE WHEN count(days_to_approve) > 0 THEN
         CAST(sign(sum(days_to_approve)) * ((20 * abs(sum(days_to_approve)) + count(days_to_approve)) // (2 * count(days_to_approve))) AS DOUBLE) / 10
       END AS avg_days_to_approve
FROM approval_log
GROUP BY 1, 2
ORDER BY month NULLS FIRST, region NULLS FIRST
