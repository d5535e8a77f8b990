-- Devices without any session log row in the 30 days before 2024-07-01.
SELECT h.fqdn, h.id AS handset_id, h.name,
       (SELECT max(s.event_time) FROM session_events s
        WHERE s.fqdn = h.fqdn AND s.handset_id = h.name
          AND s.event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS last_seen
FROM handsets h
WHERE NOT EXISTS (SELECT 1 FROM session_events s
                  WHERE s.fqdn = h.fqdn AND s.handset_id = h.name
                    AND s.event_time >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
                    AND s.event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00')
