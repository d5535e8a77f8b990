-- Idle hours as each midnight's export saw them against what all rows say.
WITH log AS (
  SELECT DISTINCT *, CAST(date_trunc('second', end_time + INTERVAL 500 MILLISECOND) AS DATE) + 1 AS run_date FROM reservation_events),
runs AS (SELECT DISTINCT fqdn, reservation_id, run_date FROM log),
seen AS (
  SELECT r.run_date AS run, l.* FROM runs r
  JOIN log l ON l.fqdn = r.fqdn AND l.reservation_id IS NOT DISTINCT FROM r.reservation_id AND l.event_time < r.run_date::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY r.fqdn, r.reservation_id, r.run_date ORDER BY l.id DESC) = 1),
latest AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY fqdn, reservation_id ORDER BY id DESC) = 1),
versions AS (
  SELECT 'sent' AS side, * EXCLUDE (run) FROM seen WHERE run = run_date
  UNION ALL SELECT 'true', * FROM latest),
idle AS (
  SELECT side, fqdn, reservation_id, run_date,
         greatest(0, epoch_us(end_time) - epoch_us(start_time) - 1000 * coalesce((
           SELECT sum(duration_in_millis) FROM session_landings c
           WHERE c.fqdn = v.fqdn AND c.handset_id = v.handset_id AND c.event_type = 'HS_CLOSE' AND c.status <> 'Error'
             AND c.event_time BETWEEN v.start_time AND v.end_time
             AND (v.side = 'true' OR c.landed_at < v.run_date::TIMESTAMPTZ)), 0)) AS us
  FROM versions v
  WHERE status = 'Success' AND NOT (event_type = 'RESERVATION_DELETE' AND start_time > event_time)),
compared AS (
  SELECT fqdn, reservation_id, run_date, coalesce(sum(us) FILTER (side = 'sent'), 0) AS was, coalesce(sum(us) FILTER (side = 'true'), 0) AS now_
  FROM idle GROUP BY ALL)
SELECT fqdn, reservation_id, run_date, CAST(was AS DOUBLE) / 3.6e9 AS sent_hours, CAST(now_ AS DOUBLE) / 3.6e9 AS true_hours,
       CAST(now_ - was AS DOUBLE) / 3.6e9 AS correction
FROM compared WHERE was <> now_
