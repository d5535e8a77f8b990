-- Distinct case-folded users with a used close, per tenant and UTC month.
SELECT fqdn,
       CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(count(DISTINCT lower(username)) AS BIGINT) AS active_users
FROM session_events
WHERE event_type = 'HS_CLOSE' AND status IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0 AND username IS NOT NULL
GROUP BY 1, 2, 3
