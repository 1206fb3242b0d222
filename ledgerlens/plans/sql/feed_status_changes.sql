-- Feed records that are an invoice's first or change its status, in arrival order.
WITH o AS (
  SELECT record_id, invoice_id, timezone('UTC', received_at) AS received_at, status,
         lag(status) OVER (PARTITION BY invoice_id ORDER BY received_at, record_id) AS from_status,
         row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, record_id) = 1 AS is_first
  FROM invoice_feed WHERE invoice_id IS NOT NULL
)
SELECT record_id, invoice_id, received_at, from_status, status AS to_status, is_first
FROM o WHERE is_first OR status IS DISTINCT FROM from_status
