-- Per vendor id, the record with the greatest update time; ties go to the greatest values (NULL lowest).
SELECT vendor_id, vendor_name, category, region, payment_terms_days, is_discounting_eligible, platform,
       timezone('UTC', updated_at) AS updated_at
FROM vendor_master WHERE vendor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY updated_at DESC, vendor_name DESC NULLS LAST, category DESC NULLS LAST, region DESC NULLS LAST, payment_terms_days DESC NULLS LAST, is_discounting_eligible DESC NULLS LAST, platform DESC NULLS LAST) = 1
