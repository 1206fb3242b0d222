-- One calendar row per date from the earliest to the latest invoice date.
WITH d AS (
  SELECT CAST(x AS DATE) AS date_key
  FROM range((SELECT min(invoice_date) FROM invoices), (SELECT max(invoice_date) FROM invoices) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(month(date_key) AS INTEGER) AS month, strftime(date_key, '%B') AS month_name,
       CAST(weekofyear(date_key) AS INTEGER) AS week_of_year, date_key = last_day(date_key) AS is_month_end
FROM d
