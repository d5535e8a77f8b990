-- Highest-id row of every reservation with its live flag.
WITH rows AS (SELECT DISTINCT * FROM reservation_events WHERE reservation_id IS NOT NULL),
last AS (SELECT *, row_number() OVER (PARTITION BY fqdn, reservation_id ORDER BY id DESC) AS rn FROM rows)
SELECT fqdn, reservation_id, id AS last_id, event_type, status, event_time, handset_id, username,
       reserved_to, start_time, end_time,
       coalesce(status = 'Success' AND NOT (event_type = 'RESERVATION_DELETE' AND start_time > event_time), false)
         AS live
FROM last WHERE rn = 1
