-- Each invoice with the vendor record in force on its invoice date.
WITH versions AS (
    SELECT *, updated_at::DATE AS valid_from
    FROM vendor_master
    WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, updated_at::DATE
        ORDER BY updated_at DESC, category DESC NULLS LAST, region DESC NULLS LAST, payment_terms_days DESC NULLS LAST,
                 is_discounting_eligible DESC NULLS LAST) = 1
),
ranges AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY vendor_id ORDER BY valid_from) AS valid_until
    FROM versions
)
SELECT i.invoice_id, i.vendor_id, i.invoice_date, i.due_date, r.updated_at AS version_updated_at, r.category, r.region,
       r.payment_terms_days, r.is_discounting_eligible,
       (i.due_date - i.invoice_date - r.payment_terms_days)::INT AS terms_gap_days
FROM invoices i
LEFT JOIN ranges r ON r.vendor_id = i.vendor_id AND i.invoice_date >= r.valid_from
                  AND (r.valid_until IS NULL OR i.invoice_date < r.valid_until)
