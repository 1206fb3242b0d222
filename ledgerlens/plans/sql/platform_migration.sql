-- Per vendor and quarter: main platform by paid spend (ties to the smallest platform, NULL first), its share, and changes.
WITH p AS (
  SELECT vendor_id, CAST(date_trunc('quarter', invoice_date) AS DATE) AS quarter, platform, sum(amount_usd) AS spend
  FROM invoices WHERE status = 'Paid' AND vendor_id IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY 1, 2, 3
), t AS (SELECT vendor_id, quarter, sum(spend) AS total FROM p GROUP BY 1, 2),
m AS (
  SELECT vendor_id, quarter, platform AS main_platform, spend FROM p
  QUALIFY row_number() OVER (PARTITION BY vendor_id, quarter ORDER BY coalesce(spend, 0) DESC, platform NULLS FIRST) = 1
), j AS (
  SELECT m.*, t.total,
         lag(main_platform) OVER (PARTITION BY m.vendor_id ORDER BY m.quarter) AS prev_main_platform,
         row_number() OVER (PARTITION BY m.vendor_id ORDER BY m.quarter) AS rn
  FROM m JOIN t USING (vendor_id, quarter)
)
SELECT vendor_id, quarter, main_platform, CAST(spend AS DECIMAL(25,2)) AS main_platform_spend,
       CASE WHEN total <> 0 AND spend IS NOT NULL THEN
         CAST(sign(spend) * sign(total) * ((20000 * abs(CAST(spend * 100 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
              // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DOUBLE) / 100
       END AS share_pct,
       prev_main_platform,
       CASE WHEN rn = 1 THEN false ELSE main_platform IS DISTINCT FROM prev_main_platform END AS platform_changed
FROM j
