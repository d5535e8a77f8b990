-- Rows per table and tenant that name people of the former partner.
WITH gone AS (
  SELECT fqdn, id, lower(name) AS name FROM fleet_users u
  WHERE lower(name) LIKE '%@oldco.example' OR EXISTS (
    SELECT 1 FROM fleet_users o WHERE o.fqdn = u.fqdn AND lower(o.name) = lower(u.name) AND lower(o.email) LIKE '%@oldco.example')),
named AS (
  SELECT 'session_events' AS table_name, fqdn, lower(username) AS a, NULL AS b FROM session_events
  UNION ALL SELECT 'session_landings', fqdn, lower(username), NULL FROM session_landings
  UNION ALL SELECT 'reservation_events', fqdn, lower(username), lower(reserved_to) FROM reservation_events
  UNION ALL SELECT 'billing_events', fqdn, lower(username), NULL FROM billing_events
  UNION ALL SELECT 'credit_events', fqdn, lower(username), NULL FROM credit_events
  UNION ALL SELECT 'fleet_users', fqdn, lower(name), NULL FROM fleet_users),
flagged AS (
  SELECT table_name, fqdn,
         coalesce(a LIKE '%@oldco.example', false) OR coalesce(b LIKE '%@oldco.example', false)
           OR EXISTS (SELECT 1 FROM gone g WHERE g.fqdn = n.fqdn AND g.name = n.a)
           OR EXISTS (SELECT 1 FROM gone g WHERE g.fqdn = n.fqdn AND g.name = n.b) AS hit
  FROM named n
  UNION ALL
  SELECT 'memberships', m.fqdn, kind IN ('user_role', 'user_group') AND EXISTS (
    SELECT 1 FROM gone g WHERE g.fqdn = m.fqdn AND g.id = m.owner_id)
  FROM memberships m)
SELECT table_name, fqdn, count(*) AS rows,
       count(*) FILTER (hit AND table_name NOT IN ('fleet_users', 'memberships')) AS changed,
       count(*) FILTER (hit AND table_name IN ('fleet_users', 'memberships')) AS removed
FROM flagged GROUP BY 1, 2
