-- Vendor master records that satisfy every declared rule (key unique, name present, lengths, domains).
SELECT v.vendor_id, v.vendor_name, v.category, v.region, v.payment_terms_days, v.is_discounting_eligible, v.platform
  FROM vendor_master v JOIN (SELECT vendor_id, count(*) AS n FROM vendor_master WHERE vendor_id IS NOT NULL GROUP BY vendor_id) c ON v.vendor_id = c.vendor_id
  WHERE c.n = 1 AND length(v.vendor_id) <= 10 AND v.vendor_name IS NOT NULL AND length(v.vendor_name) <= 200
    AND coalesce(length(v.category) <= 100, true)
    AND coalesce(v.region IN ('APAC','EMEA','AMER'), true)
    AND coalesce(v.platform IN ('SAP Ariba','Coupa','Tungsten Network','Legacy ERP','Other'), true)
