-- Creation, edit counts, failures and first/last booked length per reservation.
WITH rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fqdn, id ORDER BY event_time) AS k
                 FROM reservation_events WHERE reservation_id IS NOT NULL) WHERE k = 1)
SELECT fqdn, reservation_id,
       min(event_time) FILTER (WHERE status = 'Success' AND event_type = 'RESERVATION_ADD') AS created_at,
       CAST(count(*) FILTER (WHERE status = 'Success' AND event_type = 'RESERVATION_UPDATE') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE status = 'Success' AND event_type = 'RESERVATION_DELETE') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'Success') AS BIGINT) AS failed,
       arg_min((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0, id) AS first_minutes,
       arg_max((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0, id) AS last_minutes,
       count(*) FILTER (WHERE status = 'Success' AND event_type IN ('RESERVATION_UPDATE', 'RESERVATION_DELETE')) > 0
         AS modified
FROM rows GROUP BY fqdn, reservation_id
