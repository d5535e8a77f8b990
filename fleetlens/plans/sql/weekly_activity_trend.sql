-- Customer hours and users per tenant and week, against the mean of the four weeks before.
WITH used AS (
  SELECT DISTINCT * FROM session_events
  WHERE event_type = 'HS_CLOSE' AND status <> 'Error' AND duration_in_millis > 0
    AND event_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND coalesce(lower(username) NOT LIKE '%@fleetops.example', true)),
weekly AS (
  SELECT fqdn, DATE '2024-01-01' + 7 * CAST(floor((epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 604800000000) AS INTEGER) AS week,
         sum(duration_in_millis) / 3600000.0 AS hours, count(DISTINCT lower(username)) AS active_users
  FROM used GROUP BY 1, 2),
filled AS (
  SELECT f.fqdn, w.week, coalesce(hours, 0) AS hours, coalesce(active_users, 0) AS active_users
  FROM (SELECT DISTINCT fqdn FROM used) f
  CROSS JOIN (SELECT DATE '2024-01-01' + 7 * CAST(i AS INTEGER) AS week FROM range(26) r(i)) w
  LEFT JOIN weekly ON weekly.fqdn = f.fqdn AND weekly.week = w.week),
compared AS (
  SELECT a.fqdn, a.week, a.hours, a.active_users,
         CASE WHEN a.week >= DATE '2024-01-29' THEN
           (SELECT sum(b.hours) / 4 FROM filled b WHERE b.fqdn = a.fqdn AND b.week BETWEEN a.week - 28 AND a.week - 7) END AS recent_hours
  FROM filled a)
SELECT fqdn, week, CAST(hours AS DOUBLE) AS hours, CAST(active_users AS BIGINT) AS active_users,
       CAST(recent_hours AS DOUBLE) AS recent_hours,
       CAST(CASE WHEN recent_hours > 0 THEN hours / recent_hours - 1 END AS DOUBLE) AS change
FROM compared
