-- Paid spend per vendor category and quarter with its exact share of the quarter's spend.
WITH v AS (
  SELECT vendor_id, any_value(category) AS category FROM vendor_master
  WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) = 1
), g AS (
  SELECT CAST(date_trunc('quarter', i.invoice_date) AS DATE) AS quarter, v.category,
         CAST(sum(i.amount_usd) AS DECIMAL(25,2)) AS spend
  FROM invoices i LEFT JOIN v ON i.vendor_id = v.vendor_id
  WHERE i.status = 'Paid' AND i.invoice_date IS NOT NULL GROUP BY 1, 2
), t AS (SELECT quarter, CAST(sum(spend) * 100 AS HUGEINT) AS tc FROM g GROUP BY quarter)
SELECT g.quarter, g.category, g.spend,
       CASE WHEN t.tc <> 0 AND g.spend IS NOT NULL THEN
         CAST(sign(g.spend) * sign(t.tc) * ((20000 * abs(CAST(g.spend * 100 AS HUGEINT)) + abs(t.tc)) // (2 * abs(t.tc))) AS DOUBLE) / 100
       END AS share_pct
FROM g JOIN t ON g.quarter IS NOT DISTINCT FROM t.quarter
