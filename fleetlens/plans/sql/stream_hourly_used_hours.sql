-- Used sessions and hours per tenant and UTC hour.
SELECT fqdn, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       CAST(count(*) AS BIGINT) AS sessions, CAST(sum(duration_in_millis) AS DOUBLE) / 3600000 AS hours
FROM session_events
WHERE event_type = 'HS_CLOSE' AND status IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0
GROUP BY 1, 2, 3
