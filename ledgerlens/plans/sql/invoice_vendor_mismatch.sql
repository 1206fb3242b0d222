-- Invoices whose region or platform differs from that of their only vendor master row.
WITH v AS (
  SELECT vendor_id, any_value(region) AS vendor_region, any_value(platform) AS vendor_platform
  FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) = 1
), j AS (
  SELECT i.invoice_id, i.vendor_id, i.region AS invoice_region, v.vendor_region,
         i.platform AS invoice_platform, v.vendor_platform,
         coalesce(i.region <> v.vendor_region, false) AS region_differs,
         coalesce(i.platform <> v.vendor_platform, false) AS platform_differs
  FROM invoices i JOIN v ON i.vendor_id = v.vendor_id
)
SELECT * FROM j WHERE region_differs OR platform_differs
