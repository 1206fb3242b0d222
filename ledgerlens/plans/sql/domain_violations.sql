-- Values outside the allowed lists, per table, column and value.
WITH pairs AS (
  SELECT 'vendor_master' AS table_name, 'region' AS column_name, region AS bad_value FROM vendor_master WHERE region NOT IN ('APAC','EMEA','AMER')
  UNION ALL SELECT 'vendor_master', 'platform', platform FROM vendor_master WHERE platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other')
  UNION ALL SELECT 'invoices', 'platform', platform FROM invoices WHERE platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other')
  UNION ALL SELECT 'invoices', 'status', status FROM invoices WHERE status NOT IN ('Paid','Approved','Pending','Disputed','Rejected')
  UNION ALL SELECT 'invoices', 'region', region FROM invoices WHERE region NOT IN ('APAC','EMEA','AMER')
  UNION ALL SELECT 'approval_log', 'region', region FROM approval_log WHERE region NOT IN ('APAC','EMEA','AMER')
  UNION ALL SELECT 'approval_log', 'platform', platform FROM approval_log WHERE platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other')
  UNION ALL SELECT 'approval_log', 'approver_type', approver_type FROM approval_log WHERE approver_type NOT IN ('Manager','Director','VP','MD')
)
SELECT table_name, column_name, bad_value, count(*) AS row_count FROM pairs GROUP BY ALL
