-- Open approval processes per region at each day end, with that day's submissions and approvals.
WITH ev AS (
  SELECT region, submitted_date AS day FROM approval_log WHERE submitted_date IS NOT NULL
  UNION ALL SELECT region, approved_date FROM approval_log WHERE submitted_date IS NOT NULL AND approved_date IS NOT NULL
), span AS (SELECT region, min(day) AS lo, max(day) AS hi FROM ev GROUP BY region),
d AS (SELECT region, CAST(x AS DATE) AS day FROM span, LATERAL (SELECT unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS x))
SELECT d.region, d.day,
       (SELECT count(*) FROM approval_log a WHERE a.region IS NOT DISTINCT FROM d.region AND a.submitted_date <= d.day
          AND (a.approved_date IS NULL OR a.approved_date > d.day)) AS open_processes,
       (SELECT count(*) FROM approval_log a WHERE a.region IS NOT DISTINCT FROM d.region AND a.submitted_date = d.day) AS submitted,
       (SELECT count(*) FROM approval_log a WHERE a.region IS NOT DISTINCT FROM d.region AND a.approved_date = d.day AND a.submitted_date IS NOT NULL) AS approved
FROM d
