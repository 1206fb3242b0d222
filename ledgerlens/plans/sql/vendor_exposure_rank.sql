-- Vendors ranked by open exposure with their exact share of all open exposure.
WITH g AS (
  SELECT vendor_id, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_exposure_usd
  FROM invoices WHERE status IS NOT NULL AND status NOT IN ('Paid', 'Rejected') GROUP BY vendor_id
), t AS (SELECT CAST(sum(total_exposure_usd) * 100 AS HUGEINT) AS tc FROM g)
SELECT vendor_id, total_exposure_usd,
       CASE WHEN t.tc <> 0 AND total_exposure_usd IS NOT NULL THEN
         CAST(sign(total_exposure_usd) * sign(t.tc) * ((20000 * abs(CAST(total_exposure_usd * 100 AS HUGEINT)) + abs(t.tc)) // (2 * abs(t.tc))) AS DOUBLE) / 100
       END AS exposure_share_pct,
       CAST(rank() OVER (ORDER BY total_exposure_usd DESC NULLS LAST) AS INTEGER) AS exposure_rank
FROM g, t
