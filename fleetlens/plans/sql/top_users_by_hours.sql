-- Ten users with the most used hours per tenant.
WITH per_user AS (
  SELECT fqdn, lower(username) AS username, sum(duration_in_millis) AS ms, count(*) AS sessions
  FROM session_events WHERE event_type = 'HS_CLOSE' AND status IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0 AND username IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fqdn ORDER BY ms DESC, username ASC) AS rnk FROM per_user)
SELECT fqdn, CAST(rnk AS INTEGER) AS rank, username, CAST(ms AS DOUBLE) / 3600000 AS hours,
       CAST(sessions AS BIGINT) AS sessions
FROM ranked WHERE rnk <= 10
