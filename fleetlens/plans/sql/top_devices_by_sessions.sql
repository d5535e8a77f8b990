-- Ten devices with the most used sessions per tenant.
WITH per_device AS (
  SELECT fqdn, handset_id, count(*) AS sessions, sum(duration_in_millis) AS ms
  FROM session_events WHERE event_type = 'HS_CLOSE' AND status IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0 GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fqdn ORDER BY sessions DESC, handset_id ASC NULLS FIRST) AS rnk
  FROM per_device)
SELECT fqdn, CAST(rnk AS INTEGER) AS rank, handset_id, CAST(sessions AS BIGINT) AS sessions,
       CAST(ms AS DOUBLE) / 3600000 AS hours
FROM ranked WHERE rnk <= 10
