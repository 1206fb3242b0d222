-- Open invoices per vendor counted by each invoice's latest feed version.
WITH l AS (
  SELECT * FROM invoice_feed WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT vendor_id, count(*) AS open_invoices,
       CAST(sum(CASE WHEN regexp_full_match(amount_usd, '-?[0-9]{1,13}([.][0-9]{1,2})?') THEN CAST(amount_usd AS DECIMAL(15,2)) END) AS DECIMAL(25,2)) AS open_amount
FROM l WHERE status IS NOT NULL AND status NOT IN ('Paid', 'Rejected')
GROUP BY vendor_id
