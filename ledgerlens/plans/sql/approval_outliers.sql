-- Approval events slower than the approver level's mean plus three sample deviations.
WITH r AS (SELECT * FROM approval_log WHERE days_to_approve IS NOT NULL),
s AS (
  SELECT approver_type,
         CAST(sum(days_to_approve) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS group_mean,
         sqrt(CAST(count(*) * sum(days_to_approve * days_to_approve) - sum(days_to_approve) * sum(days_to_approve) AS DOUBLE)
              / CAST(count(*) * (count(*) - 1) AS DOUBLE)) AS group_stddev
  FROM r GROUP BY approver_type HAVING count(*) >= 2
)
SELECT r.process_id, r.approver_type, r.days_to_approve, s.group_mean, s.group_stddev
FROM r JOIN s ON r.approver_type IS NOT DISTINCT FROM s.approver_type
WHERE r.days_to_approve > s.group_mean + 3.0 * s.group_stddev
