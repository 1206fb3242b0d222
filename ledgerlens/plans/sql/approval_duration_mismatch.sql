-- Approval events with a negative stored duration or one that disagrees with the dates.
SELECT process_id, days_to_approve, CAST(date_diff('day', submitted_date, approved_date) AS INTEGER) AS date_difference
FROM approval_log
WHERE days_to_approve < 0
   OR (days_to_approve IS NOT NULL AND submitted_date IS NOT NULL AND approved_date IS NOT NULL
       AND date_diff('day', submitted_date, approved_date) <> days_to_approve)
