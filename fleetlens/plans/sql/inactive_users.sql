-- Customer users with no device open in the 30 days before 2024-07-01.
WITH last_open AS (
  SELECT u.fqdn, u.id AS user_id, u.name AS username, u.email,
         (SELECT max(s.event_time) FROM session_events s
          WHERE s.fqdn = u.fqdn AND s.username = u.name AND s.event_type = 'HS_OPEN'
            AND s.status <> 'Error' AND s.event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS last_open
  FROM fleet_users u
  WHERE u.email IS NOT NULL AND lower(u.email) NOT LIKE '%@fleetops.example' AND u.email LIKE '%')
SELECT fqdn, user_id, username, email, last_open,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(last_open)) / 86400000000.0) AS INTEGER)
         AS days_since
FROM last_open
WHERE last_open IS NULL OR last_open < TIMESTAMPTZ '2024-06-01 00:00:00+00'
