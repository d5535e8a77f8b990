-- Per device and UTC day: merged busy time (islands of overlapping sessions), closes, share of the day.
WITH sessions AS (
  SELECT fqdn, handset_id, event_time - to_milliseconds(duration_in_millis) AS s, event_time AS e FROM (SELECT DISTINCT fqdn, handset_id, username, event_time, duration_in_millis FROM session_events
         WHERE event_type = 'HS_CLOSE' AND status = 'Success' AND duration_in_millis > 0)),
marked AS (
  SELECT *, CASE WHEN s > max(e) OVER (PARTITION BY fqdn, handset_id ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 1 ELSE 0 END AS new_island,
         max(e) OVER (PARTITION BY fqdn, handset_id ORDER BY s, e
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach
  FROM sessions),
islands AS (
  SELECT fqdn, handset_id, min(s) AS s, max(e) AS e
  FROM (SELECT *, sum(CASE WHEN prev_reach IS NULL OR s > prev_reach THEN 1 ELSE 0 END)
                    OVER (PARTITION BY fqdn, handset_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
        FROM marked)
  GROUP BY fqdn, handset_id, island),
island_days AS (
  SELECT fqdn, handset_id, s, e, CAST(d AS DATE) AS day
  FROM (SELECT *, unnest(generate_series(CAST(s AT TIME ZONE 'UTC' AS DATE),
                                         CAST((e - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE),
                                         INTERVAL 1 DAY)) AS d FROM islands)),
used AS (
  SELECT fqdn, handset_id, day,
         sum(epoch_us(least(e, CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'))
             - epoch_us(greatest(s, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC'))) AS us
  FROM island_days GROUP BY 1, 2, 3),
closes AS (
  SELECT fqdn, handset_id, CAST(e AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS closes
  FROM sessions GROUP BY 1, 2, 3)
SELECT coalesce(u.fqdn, c.fqdn) AS fqdn, coalesce(u.handset_id, c.handset_id) AS handset_id,
       coalesce(u.day, c.day) AS day, CAST(coalesce(u.us, 0) AS DOUBLE) / 1000 AS used_ms,
       CAST(coalesce(c.closes, 0) AS BIGINT) AS closes,
       CAST(coalesce(u.us, 0) AS DOUBLE) / 1000 / 86400000 AS utilization
FROM used u FULL JOIN closes c
  ON u.fqdn = c.fqdn AND u.handset_id IS NOT DISTINCT FROM c.handset_id AND u.day = c.day
