-- Quarterly paid spend per region with a year-to-date total restarting each calendar year.
WITH q AS (
  SELECT CAST(date_trunc('quarter', invoice_date) AS DATE) AS quarter, region,
         CAST(sum(amount_usd) AS DECIMAL(25,2)) AS quarterly_spend
  FROM invoices WHERE status = 'Paid' GROUP BY 1, 2
)
SELECT quarter, region, quarterly_spend,
       CAST(sum(quarterly_spend) OVER (PARTITION BY region, year(quarter) ORDER BY quarter
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(35,2)) AS ytd_spend
FROM q
