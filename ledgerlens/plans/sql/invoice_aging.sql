-- Open exposure per vendor in four overdue-age buckets as of {as_of}.
SELECT vendor_id,
       count(*) AS invoice_count,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_exposure_usd,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '{as_of}') BETWEEN 1 AND 30 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_0_30,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '{as_of}') BETWEEN 31 AND 60 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_31_60,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '{as_of}') BETWEEN 61 AND 90 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_61_90,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '{as_of}') > 90 THEN amount_usd ELSE 0 END) AS DECIMAL(25,2)) AS aged_90_plus
FROM invoices
WHERE status IS NOT NULL AND status NOT IN ('Paid', 'Rejected')
GROUP BY vendor_id
ORDER BY total_exposure_usd DESC NULLS LAST
