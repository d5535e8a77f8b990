-- Most sessions open at once per tenant and UTC day, and when first reached.
WITH sessions AS (
  SELECT fqdn, event_time - to_milliseconds(duration_in_millis) AS s, event_time AS e FROM (SELECT DISTINCT fqdn, handset_id, username, event_time, duration_in_millis FROM session_events
         WHERE event_type = 'HS_CLOSE' AND status = 'Success' AND duration_in_millis > 0)),
days AS (
  SELECT DISTINCT fqdn, CAST(d AS DATE) AS day
  FROM (SELECT fqdn, unnest(generate_series(CAST(s AT TIME ZONE 'UTC' AS DATE),
                                            CAST((e - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE),
                                            INTERVAL 1 DAY)) AS d FROM sessions)),
instants AS (
  SELECT fqdn, s AS t FROM sessions UNION SELECT fqdn, e FROM sessions
  UNION SELECT fqdn, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' FROM days),
open_at AS (
  SELECT i.fqdn, i.t,
         (SELECT count(*) FROM sessions x WHERE x.fqdn = i.fqdn AND x.s <= i.t AND i.t < x.e) AS n
  FROM instants i),
per_day AS (
  SELECT o.fqdn, d.day, o.t, o.n,
         row_number() OVER (PARTITION BY o.fqdn, d.day ORDER BY o.n DESC, o.t ASC) AS rn
  FROM open_at o JOIN days d ON d.fqdn = o.fqdn AND CAST(o.t AT TIME ZONE 'UTC' AS DATE) = d.day)
SELECT fqdn, day, CAST(n AS BIGINT) AS peak, t AS peak_at FROM per_day WHERE rn = 1
