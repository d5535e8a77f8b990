-- Sessions closed while their user held no active reservation on the device.
WITH active AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fqdn, reservation_id ORDER BY id DESC) AS rn
        FROM reservation_events WHERE reservation_id IS NOT NULL) x
        WHERE rn = 1 AND status = 'Success' AND NOT (event_type = 'RESERVATION_DELETE' AND start_time > event_time)
          AND event_type <> 'RESERVATION_DELETE'),
sessions AS (SELECT DISTINCT fqdn, handset_id, username, event_time, duration_in_millis FROM session_events
         WHERE event_type = 'HS_CLOSE' AND status = 'Success' AND duration_in_millis > 0)
SELECT s.fqdn, s.handset_id, CAST(year(s.event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(s.event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS sessions, CAST(sum(s.duration_in_millis) AS DOUBLE) / 3600000 AS hours
FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM active r WHERE r.fqdn = s.fqdn AND r.handset_id = s.handset_id
                  AND r.reserved_to = s.username AND r.start_time <= s.event_time AND s.event_time < r.end_time)
GROUP BY 1, 2, 3, 4
