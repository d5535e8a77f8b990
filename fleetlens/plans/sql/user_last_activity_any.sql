-- Latest activity per user across the four logs; earlier log wins ties.
WITH acts AS (
  SELECT fqdn, username AS name, event_time AS t, 1 AS src FROM session_events
  UNION ALL SELECT fqdn, username, event_time, 2 FROM reservation_events
  UNION ALL SELECT fqdn, reserved_to, event_time, 2 FROM reservation_events
  UNION ALL SELECT fqdn, username, end_time, 3 FROM billing_events
  UNION ALL SELECT fqdn, username, event_time, 4 FROM credit_events),
best AS (
  SELECT fqdn, name, t, src,
         row_number() OVER (PARTITION BY fqdn, name ORDER BY t DESC, src ASC) AS rn
  FROM acts WHERE name IS NOT NULL AND t IS NOT NULL)
SELECT u.fqdn, u.id AS user_id, u.name AS username, b.t AS last_activity,
       CASE b.src WHEN 1 THEN 'session' WHEN 2 THEN 'reservation' WHEN 3 THEN 'billing'
                  WHEN 4 THEN 'credit' END AS source
FROM fleet_users u LEFT JOIN best b ON b.fqdn = u.fqdn AND b.name = u.name AND b.rn = 1
