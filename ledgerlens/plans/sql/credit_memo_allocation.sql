-- Open credit memos set against open invoices of the same vendor, both oldest first.
WITH items AS (
    SELECT vendor_id, invoice_id, amount_usd < 0 AS is_credit, abs(amount_usd) AS size,
           sum(abs(amount_usd)) OVER (
               PARTITION BY vendor_id, amount_usd < 0
               ORDER BY invoice_date NULLS FIRST, invoice_id NULLS FIRST, amount_usd
               ROWS UNBOUNDED PRECEDING) AS stop
    FROM invoices
    WHERE status NOT IN ('Paid', 'Rejected') AND amount_usd <> 0
),
totals AS (
    SELECT vendor_id, least(coalesce(sum(size) FILTER (is_credit), 0), coalesce(sum(size) FILTER (NOT is_credit), 0)) AS common
    FROM items
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
)
SELECT c.vendor_id, 'applied' AS kind, c.invoice_id AS credit_id, b.invoice_id AS bill_id,
       (least(c.stop, b.stop) - greatest(c.stop - c.size, b.stop - b.size))::DECIMAL(15, 2) AS amount
FROM items c
JOIN items b ON b.vendor_id = c.vendor_id AND c.is_credit AND NOT b.is_credit
            AND c.stop - c.size < b.stop AND b.stop - b.size < c.stop
UNION ALL
SELECT i.vendor_id, CASE WHEN is_credit THEN 'unused' ELSE 'owed' END, CASE WHEN is_credit THEN invoice_id END,
       CASE WHEN NOT is_credit THEN invoice_id END,
       CASE WHEN i.vendor_id IS NULL THEN size ELSE stop - greatest(stop - size, common) END::DECIMAL(15, 2)
FROM items i
LEFT JOIN totals t ON t.vendor_id = i.vendor_id
WHERE i.vendor_id IS NULL OR stop > common
