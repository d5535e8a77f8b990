-- Successful token orders of customer users as negative charges.
SELECT DISTINCT c.fqdn, 'Credit' AS entry_type, c.event_time AS initiation_time, c.event_time AS start_time,
       c.event_time AS end_time, -c.num_of_tokens AS tokens_charged, CAST(0 AS BIGINT) AS tokens_used, c.username,
       CAST(NULL AS VARCHAR) AS initiated_by, CAST(NULL AS VARCHAR) AS handset_id,
       c.token_order_id AS charging_or_reservation_id, CAST(NULL AS VARCHAR) AS modified
FROM credit_events c
WHERE c.event_type = 'ORDER_CREATE' AND c.status = 'Success'
  AND c.event_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND c.event_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND EXISTS (SELECT 1 FROM fleet_users u WHERE u.fqdn = c.fqdn AND u.name = c.username AND u.email IS NOT NULL AND lower(u.email) NOT LIKE '%@fleetops.example' AND u.email LIKE '%')
