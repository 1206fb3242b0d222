-- Pareto curve of paid spend: position, cumulative share and the vendors making up 80%.
WITH g AS (
  SELECT vendor_id, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS spend FROM invoices
  WHERE status = 'Paid' AND vendor_id IS NOT NULL AND amount_usd IS NOT NULL GROUP BY vendor_id
), o AS (
  SELECT *, row_number() OVER (ORDER BY spend DESC, vendor_id) AS spend_position,
         sum(spend) OVER (ORDER BY spend DESC, vendor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM g
), t AS (SELECT sum(spend) AS total FROM g)
SELECT vendor_id, spend, spend_position,
       CASE WHEN t.total <> 0 THEN CAST(cum AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE) END AS cumulative_share_pct,
       (spend_position = 1 OR (cum - spend) * 100 < t.total * 80) AS in_core
FROM o, t
