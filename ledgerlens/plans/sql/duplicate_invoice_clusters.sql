-- Connected clusters of candidate duplicate pairs, labelled by their smallest invoice id.
WITH c AS (
  SELECT * FROM invoices
  WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND amount_usd IS NOT NULL
    AND amount_usd <> 0 AND (status IS NULL OR status <> 'Rejected')
), p AS (
  SELECT a.invoice_id AS invoice_id_a, b.invoice_id AS invoice_id_b, a.vendor_id, a.amount_usd,
         CAST(abs(date_diff('day', a.invoice_date, b.invoice_date)) AS INTEGER) AS days_apart
  FROM c a JOIN c b ON a.vendor_id = b.vendor_id AND a.amount_usd = b.amount_usd AND a.invoice_id < b.invoice_id
  WHERE abs(date_diff('day', a.invoice_date, b.invoice_date)) <= 7
), pairs AS (
  SELECT invoice_id_a, invoice_id_b, vendor_id, amount_usd, days_apart FROM p
  QUALIFY row_number() OVER (PARTITION BY invoice_id_a, invoice_id_b ORDER BY days_apart, vendor_id, amount_usd) = 1
), e AS (
  SELECT invoice_id_a AS x, invoice_id_b AS y FROM pairs UNION SELECT invoice_id_b, invoice_id_a FROM pairs
), reach AS (
  WITH RECURSIVE walk(node, other) AS (
    SELECT x, x FROM e UNION SELECT walk.node, e.y FROM walk JOIN e ON walk.other = e.x
  ) SELECT node, min(other) AS cluster_id FROM walk GROUP BY node
)
SELECT node AS invoice_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM reach
