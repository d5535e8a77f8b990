-- Billable segments ending in [2024-01-01, 2025-01-01) collapsed per user, device and charge.
SELECT b.fqdn, 'Session' AS entry_type, min(b.start_time) AS initiation_time, min(b.start_time) AS start_time,
       max(b.end_time) AS end_time, CAST(sum(b.num_of_tokens) AS BIGINT) AS tokens_charged,
       CAST(sum(b.num_of_tokens) AS BIGINT) AS tokens_used, b.username, b.username AS initiated_by,
       b.handsets AS handset_id, b.charging_id AS charging_or_reservation_id, CAST(NULL AS VARCHAR) AS modified
FROM billing_events b
WHERE b.billing_trigger_type IN ('INTERACTIVE', 'ALLOCATION_CONTINUE', 'SCRIPT') AND b.status = 'Success'
  AND b.end_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND b.end_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND EXISTS (SELECT 1 FROM handsets h WHERE h.fqdn = b.fqdn AND h.name = b.handsets)
  AND EXISTS (SELECT 1 FROM fleet_users u WHERE u.fqdn = b.fqdn AND u.name = b.username AND u.email IS NOT NULL AND lower(u.email) NOT LIKE '%@fleetops.example' AND u.email LIKE '%')
GROUP BY b.fqdn, b.username, b.handsets, b.charging_id
