-- Used sessions and hours per tenant and duration band.
SELECT fqdn,
       CASE WHEN duration_in_millis < 60000 THEN 'lt_1m'
            WHEN duration_in_millis < 300000 THEN '1m_5m'
            WHEN duration_in_millis < 900000 THEN '5m_15m'
            WHEN duration_in_millis < 3600000 THEN '15m_1h'
            WHEN duration_in_millis < 14400000 THEN '1h_4h'
            WHEN duration_in_millis < 86400000 THEN '4h_24h'
            ELSE 'ge_24h' END AS band,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(duration_in_millis) AS DOUBLE) / 3600000 AS hours
FROM session_events WHERE event_type = 'HS_CLOSE' AND status IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0
GROUP BY 1, 2
