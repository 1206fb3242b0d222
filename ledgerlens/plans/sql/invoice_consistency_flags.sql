-- Invoices with contradictory status, dates or amount, flags in a fixed order.
WITH f AS (
  SELECT invoice_id, vendor_id, status,
         list_filter([
           CASE WHEN status = 'Paid' AND paid_date IS NULL THEN 'paid_without_date' END,
           CASE WHEN paid_date IS NOT NULL AND (status IS NULL OR status <> 'Paid') THEN 'date_without_paid' END,
           CASE WHEN paid_date < invoice_date THEN 'paid_before_invoice' END,
           CASE WHEN due_date < invoice_date THEN 'due_before_invoice' END,
           CASE WHEN amount_usd <= 0 THEN 'non_positive_amount' END], lambda x: x IS NOT NULL) AS flags
  FROM invoices
)
SELECT * FROM f WHERE len(flags) > 0
