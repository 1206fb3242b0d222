-- Outstanding and overdue balances at each month end from {start} to {end}.
WITH m AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM range(DATE_TRUNC('month', DATE '{start}'), DATE_TRUNC('month', DATE '{end}') + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)
), f AS (
  SELECT m.month_end, i.amount_usd, i.due_date
  FROM m JOIN invoices i
    ON i.invoice_date <= m.month_end
   AND (i.status IS NULL OR i.status <> 'Rejected')
   AND (i.paid_date IS NULL OR i.paid_date > m.month_end)
)
SELECT m.month_end,
       count(f.month_end) AS open_count,
       CAST(coalesce(sum(f.amount_usd), 0) AS DECIMAL(25,2)) AS open_amount,
       CAST(coalesce(sum(f.amount_usd) FILTER (WHERE f.due_date < m.month_end), 0) AS DECIMAL(25,2)) AS overdue_amount
FROM m LEFT JOIN f ON f.month_end = m.month_end
WHERE m.month_end BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY m.month_end ORDER BY m.month_end
