-- Open exposure at each month end from {start} to {end}, split by days overdue at that date.
WITH m AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM range(DATE_TRUNC('month', DATE '{start}'), DATE_TRUNC('month', DATE '{end}') + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)
), f AS (
  SELECT m.month_end, i.amount_usd, date_diff('day', i.due_date, m.month_end) AS age
  FROM m JOIN invoices i
    ON i.invoice_date <= m.month_end
   AND (i.status IS NULL OR i.status <> 'Rejected')
   AND (i.paid_date IS NULL OR i.paid_date > m.month_end)
)
SELECT m.month_end,
       count(f.month_end) AS open_count,
       CAST(coalesce(sum(f.amount_usd) FILTER (WHERE f.age IS NULL OR f.age <= 0), 0) AS DECIMAL(25,2)) AS current_amount,
       CAST(coalesce(sum(f.amount_usd) FILTER (WHERE f.age BETWEEN 1 AND 30), 0) AS DECIMAL(25,2)) AS aged_1_30,
       CAST(coalesce(sum(f.amount_usd) FILTER (WHERE f.age BETWEEN 31 AND 60), 0) AS DECIMAL(25,2)) AS aged_31_60,
       CAST(coalesce(sum(f.amount_usd) FILTER (WHERE f.age BETWEEN 61 AND 90), 0) AS DECIMAL(25,2)) AS aged_61_90,
       CAST(coalesce(sum(f.amount_usd) FILTER (WHERE f.age >= 91), 0) AS DECIMAL(25,2)) AS aged_91_plus
FROM m LEFT JOIN f ON f.month_end = m.month_end
WHERE m.month_end BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY m.month_end ORDER BY m.month_end
