-- SLO breaches by region and month split into marginal (8-14 days) and severe (15+ days).
SELECT region, CAST(date_trunc('month', submitted_date) AS DATE) AS month, count(*) AS breach_count,
       count(*) FILTER (WHERE days_to_approve BETWEEN 8 AND 14) AS marginal_count,
       count(*) FILTER (WHERE days_to_approve >= 15) AS severe_count,
       CAST((2000 * count(*) FILTER (WHERE days_to_approve >= 15) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS severe_share_pct
FROM approval_log WHERE NOT coalesce(days_to_approve <= slo_target_days, false)
GROUP BY 1, 2
