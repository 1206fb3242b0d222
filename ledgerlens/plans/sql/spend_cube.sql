-- Paid spend for every combination of quarter, region and vendor category, subtotals included.
WITH v AS (
  SELECT vendor_id, max(category) AS category FROM vendor_master GROUP BY vendor_id HAVING count(*) = 1
), p AS (
  SELECT CAST(date_trunc('quarter', i.invoice_date) AS DATE) AS quarter, i.region, v.category, i.vendor_id, i.amount_usd
  FROM invoices i LEFT JOIN v ON v.vendor_id = i.vendor_id WHERE i.status = 'Paid'
)
SELECT CASE grouping(quarter, region, category)
         WHEN 0 THEN 'quarter+region+category' WHEN 1 THEN 'quarter+region' WHEN 2 THEN 'quarter+category'
         WHEN 3 THEN 'quarter' WHEN 4 THEN 'region+category' WHEN 5 THEN 'region' WHEN 6 THEN 'category' ELSE 'total' END AS breakdown,
       quarter, region, category, count(*) AS invoice_count, count(DISTINCT vendor_id) AS vendor_count,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS spend_usd
FROM p GROUP BY CUBE (quarter, region, category)
