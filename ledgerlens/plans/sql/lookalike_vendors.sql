-- Vendor ids whose names match another id's name after lower-casing and collapsing white space.
WITH ids AS (
  SELECT DISTINCT vendor_id, trim(regexp_replace(lower(vendor_name), '\s+', ' ', 'g')) AS normalized_name
  FROM vendor_master WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL
), g AS (
  SELECT normalized_name, count(*) AS group_size, min(vendor_id) AS group_id FROM ids
  GROUP BY normalized_name HAVING count(*) >= 2
)
SELECT ids.vendor_id, ids.normalized_name, g.group_id, g.group_size FROM ids JOIN g USING (normalized_name)
