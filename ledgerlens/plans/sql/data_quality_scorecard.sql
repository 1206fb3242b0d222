-- Violated load rules per source table with the table's row count.
WITH vk AS (SELECT vendor_id, count(*) AS n FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY 1),
ik AS (SELECT invoice_id, count(*) AS n FROM invoices WHERE invoice_id IS NOT NULL GROUP BY 1),
pk AS (SELECT process_id, count(*) AS n FROM approval_log WHERE process_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT 'vendor_master' AS table_name, 'null_key' AS rule, 'vendor_id' AS column_name, (SELECT count(*) FROM vendor_master WHERE vendor_id IS NULL) AS violating_rows
  UNION ALL SELECT 'vendor_master', 'repeated_key', 'vendor_id', (SELECT coalesce(sum(n), 0) FROM vk WHERE n > 1)
  UNION ALL SELECT 'vendor_master', 'not_null', 'vendor_name', (SELECT count(*) FROM vendor_master WHERE vendor_name IS NULL)
  UNION ALL SELECT 'vendor_master', 'domain', 'region', (SELECT count(*) FROM vendor_master WHERE region NOT IN ('APAC','EMEA','AMER'))
  UNION ALL SELECT 'vendor_master', 'domain', 'platform', (SELECT count(*) FROM vendor_master WHERE platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other'))
  UNION ALL SELECT 'vendor_master', 'length', 'vendor_id', (SELECT count(*) FROM vendor_master WHERE length(vendor_id) > 10)
  UNION ALL SELECT 'vendor_master', 'length', 'vendor_name', (SELECT count(*) FROM vendor_master WHERE length(vendor_name) > 200)
  UNION ALL SELECT 'vendor_master', 'length', 'category', (SELECT count(*) FROM vendor_master WHERE length(category) > 100)
  UNION ALL SELECT 'vendor_master', 'length', 'region', (SELECT count(*) FROM vendor_master WHERE length(region) > 10)
  UNION ALL SELECT 'vendor_master', 'length', 'platform', (SELECT count(*) FROM vendor_master WHERE length(platform) > 100)
  UNION ALL SELECT 'invoices', 'null_key', 'invoice_id', (SELECT count(*) FROM invoices WHERE invoice_id IS NULL)
  UNION ALL SELECT 'invoices', 'repeated_key', 'invoice_id', (SELECT coalesce(sum(n), 0) FROM ik WHERE n > 1)
  UNION ALL SELECT 'invoices', 'domain', 'platform', (SELECT count(*) FROM invoices WHERE platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other'))
  UNION ALL SELECT 'invoices', 'domain', 'status', (SELECT count(*) FROM invoices WHERE status NOT IN ('Paid','Approved','Pending','Disputed','Rejected'))
  UNION ALL SELECT 'invoices', 'domain', 'region', (SELECT count(*) FROM invoices WHERE region NOT IN ('APAC','EMEA','AMER'))
  UNION ALL SELECT 'invoices', 'length', 'invoice_id', (SELECT count(*) FROM invoices WHERE length(invoice_id) > 15)
  UNION ALL SELECT 'invoices', 'length', 'vendor_id', (SELECT count(*) FROM invoices WHERE length(vendor_id) > 10)
  UNION ALL SELECT 'invoices', 'length', 'platform', (SELECT count(*) FROM invoices WHERE length(platform) > 100)
  UNION ALL SELECT 'invoices', 'length', 'status', (SELECT count(*) FROM invoices WHERE length(status) > 20)
  UNION ALL SELECT 'invoices', 'length', 'region', (SELECT count(*) FROM invoices WHERE length(region) > 10)
  UNION ALL SELECT 'invoices', 'length', 'invoice_type', (SELECT count(*) FROM invoices WHERE length(invoice_type) > 30)
  UNION ALL SELECT 'invoices', 'orphan', 'vendor_id', (SELECT count(*) FROM invoices i WHERE vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendor_master v WHERE v.vendor_id = i.vendor_id))
  UNION ALL SELECT 'approval_log', 'null_key', 'process_id', (SELECT count(*) FROM approval_log WHERE process_id IS NULL)
  UNION ALL SELECT 'approval_log', 'repeated_key', 'process_id', (SELECT coalesce(sum(n), 0) FROM pk WHERE n > 1)
  UNION ALL SELECT 'approval_log', 'domain', 'region', (SELECT count(*) FROM approval_log WHERE region NOT IN ('APAC','EMEA','AMER'))
  UNION ALL SELECT 'approval_log', 'domain', 'platform', (SELECT count(*) FROM approval_log WHERE platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other'))
  UNION ALL SELECT 'approval_log', 'domain', 'approver_type', (SELECT count(*) FROM approval_log WHERE approver_type NOT IN ('Manager','Director','VP','MD'))
  UNION ALL SELECT 'approval_log', 'length', 'process_id', (SELECT count(*) FROM approval_log WHERE length(process_id) > 15)
  UNION ALL SELECT 'approval_log', 'length', 'region', (SELECT count(*) FROM approval_log WHERE length(region) > 10)
  UNION ALL SELECT 'approval_log', 'length', 'platform', (SELECT count(*) FROM approval_log WHERE length(platform) > 100)
  UNION ALL SELECT 'approval_log', 'length', 'approver_type', (SELECT count(*) FROM approval_log WHERE length(approver_type) > 50)
), t AS (
  SELECT 'vendor_master' AS table_name, count(*) AS total_rows FROM vendor_master
  UNION ALL SELECT 'invoices', count(*) FROM invoices
  UNION ALL SELECT 'approval_log', count(*) FROM approval_log
)
SELECT r.table_name, r.rule, r.column_name, CAST(r.violating_rows AS BIGINT) AS violating_rows, t.total_rows
FROM r JOIN t USING (table_name) WHERE r.violating_rows > 0
