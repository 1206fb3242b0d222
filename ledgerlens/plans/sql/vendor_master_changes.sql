-- Vendor records that change an attribute of the vendor id's previous record (by update time).
WITH o AS (
  SELECT vendor_id, timezone('UTC', updated_at) AS updated_at, vendor_name, category, region,
         payment_terms_days, is_discounting_eligible, platform,
         row_number() OVER w AS rn,
         lag(vendor_name) OVER w AS p_name, lag(category) OVER w AS p_category, lag(region) OVER w AS prev_region,
         lag(payment_terms_days) OVER w AS prev_payment_terms_days,
         lag(is_discounting_eligible) OVER w AS prev_is_discounting_eligible, lag(platform) OVER w AS p_platform
  FROM vendor_master WHERE vendor_id IS NOT NULL
  WINDOW w AS (PARTITION BY vendor_id ORDER BY updated_at, vendor_name NULLS FIRST, category NULLS FIRST,
               region NULLS FIRST, payment_terms_days NULLS FIRST, is_discounting_eligible NULLS FIRST, platform NULLS FIRST)
), c AS (
  SELECT *, list_filter([
      CASE WHEN vendor_name IS DISTINCT FROM p_name THEN 'vendor_name' END,
      CASE WHEN category IS DISTINCT FROM p_category THEN 'category' END,
      CASE WHEN region IS DISTINCT FROM prev_region THEN 'region' END,
      CASE WHEN payment_terms_days IS DISTINCT FROM prev_payment_terms_days THEN 'payment_terms_days' END,
      CASE WHEN is_discounting_eligible IS DISTINCT FROM prev_is_discounting_eligible THEN 'is_discounting_eligible' END,
      CASE WHEN platform IS DISTINCT FROM p_platform THEN 'platform' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM o WHERE rn > 1
)
SELECT vendor_id, updated_at, changed_columns, prev_payment_terms_days, payment_terms_days,
       prev_region, region, prev_is_discounting_eligible, is_discounting_eligible
FROM c WHERE len(changed_columns) > 0
