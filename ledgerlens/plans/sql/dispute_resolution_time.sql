-- Days from each invoice's first Disputed feed record to its next record with another status, per platform and month.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, record_id) AS pos
  FROM invoice_feed WHERE invoice_id IS NOT NULL
), s AS (
  SELECT invoice_id, pos, received_at, platform FROM r WHERE status = 'Disputed'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY pos) = 1
), e AS (
  SELECT s.invoice_id, min(r.received_at) AS end_at FROM s JOIN r ON r.invoice_id = s.invoice_id AND r.pos > s.pos
  WHERE r.status IS DISTINCT FROM 'Disputed' GROUP BY s.invoice_id
), j AS (
  SELECT s.platform, CAST(date_trunc('month', CAST(timezone('UTC', s.received_at) AS DATE)) AS DATE) AS month,
         date_diff('day', CAST(timezone('UTC', s.received_at) AS DATE), CAST(timezone('UTC', e.end_at) AS DATE)) AS days,
         e.end_at
  FROM s LEFT JOIN e USING (invoice_id)
)
SELECT platform, month, count(*) AS disputes, count(end_at) AS resolved,
       CASE WHEN count(days) > 0 THEN
         CAST(sign(sum(days)) * ((20 * abs(sum(days)) + count(days)) // (2 * count(days))) AS DOUBLE) / 10
       END AS avg_days_to_resolve,
       CAST(max(days) AS INTEGER) AS max_days_to_resolve
FROM j GROUP BY platform, month
