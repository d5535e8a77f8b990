-- Newest deciding open or close per device, and when any row last named it.
WITH seen AS (
  SELECT fqdn, handset_id, max(event_time) AS last_seen FROM session_events WHERE handset_id IS NOT NULL GROUP BY 1, 2),
deciding AS (
  SELECT fqdn, handset_id, event_type, event_time, username,
         row_number() OVER (PARTITION BY fqdn, handset_id
                            ORDER BY event_time DESC, event_type = 'HS_CLOSE' DESC, username ASC NULLS LAST) AS n
  FROM session_events WHERE event_type IN ('HS_OPEN', 'HS_CLOSE') AND status <> 'Error')
SELECT s.fqdn, s.handset_id,
       CASE d.event_type WHEN 'HS_OPEN' THEN 'in use' WHEN 'HS_CLOSE' THEN 'free' ELSE 'unknown' END AS state,
       d.event_time AS since, d.username, s.last_seen
FROM seen s LEFT JOIN deciding d ON d.fqdn = s.fqdn AND d.handset_id = s.handset_id AND d.n = 1
