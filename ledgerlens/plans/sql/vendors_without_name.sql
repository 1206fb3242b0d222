-- Vendor master records without a name.
SELECT vendor_id, timezone('UTC', updated_at) AS updated_at FROM vendor_master WHERE vendor_name IS NULL
