-- Breach count and severity by region, platform and approver level.
WITH b AS (
  SELECT *, days_to_approve - slo_target_days AS over_slo FROM approval_log
  WHERE NOT coalesce(days_to_approve <= slo_target_days, false)
)
SELECT region, platform, approver_type,
       count(*) AS breach_count,
       CASE WHEN count(days_to_approve) > 0 THEN
         CAST(sign(sum(days_to_approve)) * ((20 * abs(sum(days_to_approve)) + count(days_to_approve)) // (2 * count(days_to_approve))) AS DOUBLE) / 10
       END AS avg_days_to_approve,
       max(days_to_approve) AS max_days_to_approve,
       CASE WHEN count(over_slo) > 0 THEN
         CAST(sign(sum(over_slo)) * ((20 * abs(sum(over_slo)) + count(over_slo)) // (2 * count(over_slo))) AS DOUBLE) / 10
       END AS avg_days_over_slo
FROM b
GROUP BY region, platform, approver_type
ORDER BY breach_count DESC
