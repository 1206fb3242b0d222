-- One alert per process whose earliest logged event (ties broken by duration, target and codes, NULL first) misses its SLO.
SELECT process_id, region, platform, approver_type, days_to_approve, slo_target_days, timezone('UTC', logged_at) AS logged_at
FROM approval_log WHERE process_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY process_id ORDER BY logged_at, days_to_approve NULLS FIRST, slo_target_days NULLS FIRST, region NULLS FIRST, platform NULLS FIRST, approver_type NULLS FIRST) = 1
    AND NOT coalesce(days_to_approve <= slo_target_days, false)
