-- Users whose sessions on one device overlap (brute-force pair count).
WITH sessions AS (
  SELECT *, event_time - to_milliseconds(duration_in_millis) AS start_time FROM (SELECT DISTINCT fqdn, handset_id, username, event_time, duration_in_millis FROM session_events
         WHERE event_type = 'HS_CLOSE' AND status = 'Success' AND duration_in_millis > 0)),
numbered AS (SELECT *, row_number() OVER () AS sid FROM sessions),
pairs AS (
  SELECT a.fqdn, a.handset_id, a.username, count(*) AS overlapping_pairs
  FROM numbered a JOIN numbered b
    ON a.fqdn = b.fqdn AND a.handset_id IS NOT DISTINCT FROM b.handset_id
   AND a.username IS NOT DISTINCT FROM b.username AND a.sid < b.sid
  WHERE least(a.event_time, b.event_time) > greatest(a.start_time, b.start_time)
  GROUP BY 1, 2, 3)
SELECT p.fqdn, p.handset_id, p.username,
       (SELECT CAST(count(*) AS BIGINT) FROM sessions s WHERE s.fqdn = p.fqdn
          AND s.handset_id IS NOT DISTINCT FROM p.handset_id AND s.username IS NOT DISTINCT FROM p.username) AS sessions,
       CAST(p.overlapping_pairs AS BIGINT) AS overlapping_pairs
FROM pairs p
