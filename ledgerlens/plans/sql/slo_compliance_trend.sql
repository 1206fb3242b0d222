-- Monthly SLO compliance per region and its change in points against the previous reported month.
WITH m AS (
  SELECT region, CAST(date_trunc('month', submitted_date) AS DATE) AS month,
         CAST((2000 * count(*) FILTER (WHERE days_to_approve <= slo_target_days) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS slo_compliance_pct
  FROM approval_log WHERE submitted_date IS NOT NULL GROUP BY 1, 2
), l AS (SELECT *, lag(slo_compliance_pct) OVER (PARTITION BY region ORDER BY month) AS prev_compliance_pct FROM m)
SELECT region, month, slo_compliance_pct, prev_compliance_pct,
       round(slo_compliance_pct - prev_compliance_pct, 1) AS change_pts
FROM l
