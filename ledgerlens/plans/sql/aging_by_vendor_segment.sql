-- Open exposure in overdue buckets by the category and region of the only master row of each vendor id.
WITH v AS (
  SELECT vendor_id, any_value(category) AS category, any_value(region) AS region
  FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) = 1
), o AS (
  SELECT i.*, v.category, v.region AS vregion, date_diff('day', i.due_date, DATE '{as_of}') AS age
  FROM invoices i LEFT JOIN v ON i.vendor_id = v.vendor_id
  WHERE i.status IS NOT NULL AND i.status NOT IN ('Paid', 'Rejected')
)
SELECT category, vregion AS region, count(*) AS invoice_count,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_exposure_usd,
       CAST(sum(CASE WHEN age BETWEEN 1 AND 30 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_0_30,
       CAST(sum(CASE WHEN age BETWEEN 31 AND 60 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_31_60,
       CAST(sum(CASE WHEN age BETWEEN 61 AND 90 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_61_90,
       CAST(sum(CASE WHEN age > 90 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_90_plus
FROM o GROUP BY category, vregion
