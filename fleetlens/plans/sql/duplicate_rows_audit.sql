-- Stored, distinct and repeated rows per log and tenant.
SELECT 'session_events' AS table_name, fqdn, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS n FROM session_events GROUP BY ALL) GROUP BY fqdn
UNION ALL
SELECT 'reservation_events', fqdn, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM reservation_events GROUP BY ALL) GROUP BY fqdn
UNION ALL
SELECT 'billing_events', fqdn, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM billing_events GROUP BY ALL) GROUP BY fqdn
UNION ALL
SELECT 'credit_events', fqdn, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM credit_events GROUP BY ALL) GROUP BY fqdn
UNION ALL
SELECT 'memberships', fqdn, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM memberships GROUP BY ALL) GROUP BY fqdn
