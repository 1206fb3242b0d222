-- Kaplan-Meier estimate of the share of invoices still unpaid, per vendor segment.
WITH pairs AS (
    SELECT v.category, v.region, v.is_discounting_eligible,
           coalesce(i.status = 'Paid' AND i.paid_date <= DATE '{as_of}', false) AS done,
           CASE WHEN i.status = 'Paid' AND i.paid_date <= DATE '{as_of}' THEN i.paid_date - i.invoice_date
                ELSE DATE '{as_of}' - i.invoice_date END::INT AS days
    FROM invoices i
    JOIN vendor_master v ON v.vendor_id = i.vendor_id
    WHERE i.invoice_date <= DATE '{as_of}'
      AND (i.status NOT IN ('Paid', 'Rejected') OR (i.status = 'Paid' AND i.paid_date IS NOT NULL))
),
by_day AS (
    SELECT category, region, is_discounting_eligible, days, count(*) AS n, count(*) FILTER (done) AS payments
    FROM pairs
    GROUP BY ALL
),
at_risk AS (
    SELECT *, sum(n) OVER (PARTITION BY category, region, is_discounting_eligible ORDER BY days DESC)::BIGINT AS at_risk
    FROM by_day
)
SELECT category, region, is_discounting_eligible, days, at_risk, payments,
       product(1 - payments / at_risk) OVER (
           PARTITION BY category, region, is_discounting_eligible ORDER BY days) AS unpaid_share
FROM at_risk
WHERE payments > 0
