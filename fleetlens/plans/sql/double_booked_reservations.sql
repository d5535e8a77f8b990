-- Pairs of active reservations overlapping on one device (brute-force pairing).
WITH active AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fqdn, reservation_id ORDER BY id DESC) AS rn
        FROM reservation_events WHERE reservation_id IS NOT NULL) x
        WHERE rn = 1 AND status = 'Success' AND NOT (event_type = 'RESERVATION_DELETE' AND start_time > event_time)
          AND event_type <> 'RESERVATION_DELETE')
SELECT a.fqdn, a.handset_id, a.reservation_id AS reservation_id_a, b.reservation_id AS reservation_id_b,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end,
       (epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time))) / 60000000.0
         AS overlap_minutes
FROM active a JOIN active b
  ON a.fqdn = b.fqdn AND a.handset_id = b.handset_id AND a.reservation_id < b.reservation_id
WHERE least(a.end_time, b.end_time) > greatest(a.start_time, b.start_time)
