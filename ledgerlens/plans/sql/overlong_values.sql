-- Text values longer than the declared limits, per table and column.
WITH l AS (
  SELECT 'vendor_master' AS table_name, 'vendor_id' AS column_name, length(vendor_id) AS n, 10 AS lim FROM vendor_master
  UNION ALL SELECT 'vendor_master', 'vendor_name', length(vendor_name), 200 FROM vendor_master
  UNION ALL SELECT 'vendor_master', 'category', length(category), 100 FROM vendor_master
  UNION ALL SELECT 'vendor_master', 'region', length(region), 10 FROM vendor_master
  UNION ALL SELECT 'vendor_master', 'platform', length(platform), 100 FROM vendor_master
  UNION ALL SELECT 'invoices', 'invoice_id', length(invoice_id), 15 FROM invoices
  UNION ALL SELECT 'invoices', 'vendor_id', length(vendor_id), 10 FROM invoices
  UNION ALL SELECT 'invoices', 'platform', length(platform), 100 FROM invoices
  UNION ALL SELECT 'invoices', 'status', length(status), 20 FROM invoices
  UNION ALL SELECT 'invoices', 'region', length(region), 10 FROM invoices
  UNION ALL SELECT 'invoices', 'invoice_type', length(invoice_type), 30 FROM invoices
  UNION ALL SELECT 'approval_log', 'process_id', length(process_id), 15 FROM approval_log
  UNION ALL SELECT 'approval_log', 'region', length(region), 10 FROM approval_log
  UNION ALL SELECT 'approval_log', 'platform', length(platform), 100 FROM approval_log
  UNION ALL SELECT 'approval_log', 'approver_type', length(approver_type), 50 FROM approval_log
)
SELECT table_name, column_name, count(*) FILTER (WHERE n > lim) AS row_count, CAST(max(n) AS INTEGER) AS max_length
FROM l GROUP BY table_name, column_name HAVING count(*) FILTER (WHERE n > lim) > 0
