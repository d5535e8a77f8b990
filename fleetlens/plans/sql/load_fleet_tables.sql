-- Stored rows per table and tenant.
SELECT 'session_events' AS table_name, fqdn, CAST(count(*) AS BIGINT) AS rows FROM session_events GROUP BY fqdn
UNION ALL SELECT 'reservation_events', fqdn, count(*) FROM reservation_events GROUP BY fqdn
UNION ALL SELECT 'billing_events', fqdn, count(*) FROM billing_events GROUP BY fqdn
UNION ALL SELECT 'credit_events', fqdn, count(*) FROM credit_events GROUP BY fqdn
UNION ALL SELECT 'fleet_users', fqdn, count(*) FROM fleet_users GROUP BY fqdn
UNION ALL SELECT 'handsets', fqdn, count(*) FROM handsets GROUP BY fqdn
UNION ALL SELECT 'memberships', fqdn, count(*) FROM memberships GROUP BY fqdn
UNION ALL SELECT 'roles', fqdn, count(*) FROM roles GROUP BY fqdn
UNION ALL SELECT 'group_defs', fqdn, count(*) FROM group_defs GROUP BY fqdn
UNION ALL SELECT 'accounts', fqdn, count(*) FROM accounts GROUP BY fqdn
UNION ALL SELECT 'tenants', lower(url), count(*) FROM tenants GROUP BY lower(url)
UNION ALL SELECT 'upload_receipts', fqdn, count(*) FROM upload_receipts GROUP BY fqdn
