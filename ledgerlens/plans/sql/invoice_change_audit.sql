-- What the accepted current feed versions change in the invoice snapshot.
WITH av AS (
  SELECT v.vendor_id, v.vendor_name, v.category, v.region, v.payment_terms_days, v.is_discounting_eligible, v.platform
  FROM vendor_master v JOIN (SELECT vendor_id, count(*) AS n FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY vendor_id) c ON v.vendor_id = c.vendor_id
  WHERE c.n = 1 AND length(v.vendor_id) <= 10 AND v.vendor_name IS NOT NULL AND length(v.vendor_name) <= 200
    AND coalesce(length(v.category) <= 100, true)
    AND coalesce(v.region IN ('APAC','EMEA','AMER'), true)
    AND coalesce(v.platform IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other'), true)
), cur AS (
  SELECT * FROM invoice_feed WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, record_id DESC) = 1
  UNION ALL SELECT * FROM invoice_feed WHERE invoice_id IS NULL
), t AS (
  SELECT record_id, invoice_id, vendor_id, platform,
         CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE) END AS invoice_date,
         CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(due_date, '%Y-%m-%d') AS DATE) END AS due_date,
         CASE WHEN regexp_full_match(paid_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(paid_date, '%Y-%m-%d') AS DATE) END AS paid_date,
         CASE WHEN regexp_full_match(amount_usd, '-?[0-9]{1,13}([.][0-9]{1,2})?') THEN CAST(amount_usd AS DECIMAL(15,2)) END AS amount_usd,
         status, region, invoice_type,
         invoice_id AS raw_invoice_id, invoice_date AS raw_invoice_date, due_date AS raw_due_date,
         paid_date AS raw_paid_date, amount_usd AS raw_amount_usd
  FROM cur
), r AS (
  SELECT t.*, f.reason FROM t, LATERAL (SELECT unnest([
    CASE WHEN length(invoice_id) > 15 THEN 'type:invoice_id' END,
    CASE WHEN length(vendor_id) > 10 THEN 'type:vendor_id' END,
    CASE WHEN length(platform) > 100 THEN 'type:platform' END,
    CASE WHEN raw_invoice_date IS NOT NULL AND invoice_date IS NULL THEN 'type:invoice_date' END,
    CASE WHEN raw_due_date IS NOT NULL AND due_date IS NULL THEN 'type:due_date' END,
    CASE WHEN raw_paid_date IS NOT NULL AND paid_date IS NULL THEN 'type:paid_date' END,
    CASE WHEN raw_amount_usd IS NOT NULL AND amount_usd IS NULL THEN 'type:amount_usd' END,
    CASE WHEN length(status) > 20 THEN 'type:status' END,
    CASE WHEN length(region) > 10 THEN 'type:region' END,
    CASE WHEN length(invoice_type) > 30 THEN 'type:invoice_type' END,
    CASE WHEN invoice_id IS NULL THEN 'null_key' END,
    CASE WHEN length(platform) <= 100 AND platform NOT IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other') THEN 'domain:platform' END,
    CASE WHEN length(status) <= 20 AND status NOT IN ('Paid','Approved','Pending','Disputed','Rejected') THEN 'domain:status' END,
    CASE WHEN length(region) <= 10 AND region NOT IN ('APAC','EMEA','AMER') THEN 'domain:region' END,
    CASE WHEN length(vendor_id) <= 10 AND vendor_id NOT IN (SELECT vendor_id FROM av) THEN 'orphan_vendor' END
  ]) AS reason) f
), f AS (
  SELECT * FROM t WHERE record_id NOT IN (SELECT record_id FROM r WHERE reason IS NOT NULL)
), d AS (
  SELECT f.invoice_id, count(i.invoice_id) AS snapshot_rows,
         coalesce(any_value(f.amount_usd), 0) - coalesce(sum(i.amount_usd), 0) AS amount_change,
         list_filter([
           CASE WHEN bool_or(i.vendor_id IS DISTINCT FROM f.vendor_id) THEN 'vendor_id' END,
           CASE WHEN bool_or(i.platform IS DISTINCT FROM f.platform) THEN 'platform' END,
           CASE WHEN bool_or(i.invoice_date IS DISTINCT FROM f.invoice_date) THEN 'invoice_date' END,
           CASE WHEN bool_or(i.due_date IS DISTINCT FROM f.due_date) THEN 'due_date' END,
           CASE WHEN bool_or(i.paid_date IS DISTINCT FROM f.paid_date) THEN 'paid_date' END,
           CASE WHEN bool_or(i.amount_usd IS DISTINCT FROM f.amount_usd) THEN 'amount_usd' END,
           CASE WHEN bool_or(i.status IS DISTINCT FROM f.status) THEN 'status' END,
           CASE WHEN bool_or(i.region IS DISTINCT FROM f.region) THEN 'region' END,
           CASE WHEN bool_or(i.invoice_type IS DISTINCT FROM f.invoice_type) THEN 'invoice_type' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM f LEFT JOIN invoices i ON i.invoice_id = f.invoice_id GROUP BY f.invoice_id
)
SELECT invoice_id, CASE WHEN snapshot_rows = 0 THEN 'new' WHEN len(changed) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN snapshot_rows = 0 THEN [] ELSE changed END AS changed_columns, snapshot_rows,
       CAST(amount_change AS DECIMAL(25,2)) AS amount_change
FROM d
