-- Invoice rows whose vendor id matches no vendor master row.
SELECT invoice_id, vendor_id, status, amount_usd FROM invoices i
WHERE vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendor_master v WHERE v.vendor_id = i.vendor_id)
