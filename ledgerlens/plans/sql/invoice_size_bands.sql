-- Invoice count and value per amount band and platform.
SELECT platform,
       CASE WHEN amount_usd < 0 THEN 'credit' WHEN amount_usd < 1000 THEN 'small'
            WHEN amount_usd < 10000 THEN 'medium' WHEN amount_usd < 100000 THEN 'large'
            ELSE 'very_large' END AS band,
       count(*) AS invoice_count, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS amount
FROM invoices WHERE amount_usd IS NOT NULL GROUP BY 1, 2
