-- Paid spend of discount-eligible vendors and its 2% saving by category and region.
WITH v AS (
  SELECT vendor_id, any_value(category) AS category, any_value(region) AS region FROM vendor_master
  WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) = 1 AND bool_and(is_discounting_eligible)
)
SELECT v.category, v.region, count(DISTINCT i.vendor_id) AS vendors, count(*) AS invoice_count,
       CAST(sum(i.amount_usd) AS DECIMAL(25,2)) AS spend,
       CAST(round(CAST(sum(i.amount_usd) AS DECIMAL(25,2)) * 0.02, 2) AS DECIMAL(25,2)) AS potential_saving
FROM invoices i JOIN v ON i.vendor_id = v.vendor_id
WHERE i.status = 'Paid' GROUP BY v.category, v.region
