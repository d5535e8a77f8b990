-- Fact references to unknown users and devices, with case-only mismatches.
WITH refs AS (
  SELECT fqdn, 'session_events' AS table_name, 'user' AS reference, username AS v FROM session_events
  UNION ALL SELECT fqdn, 'reservation_events', 'user', username FROM reservation_events
  UNION ALL SELECT fqdn, 'billing_events', 'user', username FROM billing_events
  UNION ALL SELECT fqdn, 'credit_events', 'user', username FROM credit_events
  UNION ALL SELECT fqdn, 'session_events', 'device', handset_id FROM session_events
  UNION ALL SELECT fqdn, 'reservation_events', 'device', handset_id FROM reservation_events
  UNION ALL SELECT fqdn, 'billing_events', 'device', handsets FROM billing_events),
names AS (
  SELECT fqdn, 'user' AS reference, name FROM fleet_users
  UNION ALL SELECT fqdn, 'device', name FROM handsets),
flagged AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM names n WHERE n.fqdn = r.fqdn AND n.reference = r.reference AND n.name = r.v) AS exact,
         EXISTS (SELECT 1 FROM names n WHERE n.fqdn = r.fqdn AND n.reference = r.reference
                   AND lower(n.name) = lower(r.v)) AS folded
  FROM refs r)
SELECT fqdn, table_name, reference,
       CAST(count(v) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT exact) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT exact AND folded) AS BIGINT) AS case_only,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls
FROM flagged GROUP BY 1, 2, 3
