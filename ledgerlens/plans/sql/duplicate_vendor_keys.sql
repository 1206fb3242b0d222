-- Vendor ids held by two or more records, plus the NULL id, with the span of update times.
WITH d AS (SELECT vendor_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM vendor_master) GROUP BY vendor_id),
c AS (SELECT vendor_id, count(*) AS copies, timezone('UTC', min(updated_at)) AS first_updated_at,
             timezone('UTC', max(updated_at)) AS last_updated_at FROM vendor_master GROUP BY vendor_id)
SELECT c.vendor_id, c.copies, d.distinct_rows, c.first_updated_at, c.last_updated_at
FROM c JOIN d ON c.vendor_id IS NOT DISTINCT FROM d.vendor_id
WHERE c.copies >= 2 OR c.vendor_id IS NULL
