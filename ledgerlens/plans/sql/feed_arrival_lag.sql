-- Arrival lag of feed records in days after the invoice date, per platform and arrival month.
WITH f AS (
  SELECT platform, CAST(date_trunc('month', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS month,
         date_diff('day', CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE) END,
                   CAST(timezone('UTC', received_at) AS DATE)) AS lag
  FROM invoice_feed
)
SELECT platform, month, count(*) AS records, count(lag) AS dated_records,
       count(*) FILTER (WHERE lag > 30) AS late_records, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM f GROUP BY platform, month
