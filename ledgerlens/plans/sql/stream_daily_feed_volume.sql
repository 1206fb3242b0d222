-- Feed records and distinct invoice ids per UTC arrival day and platform.
SELECT CAST(date_trunc('day', timezone('UTC', received_at)) AS TIMESTAMP) AS window_start, platform,
       count(*) AS records, count(DISTINCT invoice_id) AS distinct_invoices
FROM invoice_feed GROUP BY 1, 2
