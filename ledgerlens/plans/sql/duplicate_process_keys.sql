-- Process ids logged two or more times: rows, distinct rows and distinct durations.
WITH d AS (SELECT process_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM approval_log) GROUP BY process_id)
SELECT a.process_id, count(*) AS copies, any_value(d.distinct_rows) AS distinct_rows,
       count(DISTINCT a.days_to_approve) AS distinct_durations
FROM approval_log a JOIN d ON a.process_id = d.process_id
GROUP BY a.process_id HAVING count(*) >= 2
