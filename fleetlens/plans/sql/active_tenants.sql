-- Valid production clouds not owned by the operator.
SELECT DISTINCT lower(url) AS fqdn, host_ip_address AS ip, tz, last_sync
FROM tenants
WHERE validity = 'Y' AND env_stat = 'production' AND sfname <> 'Fleetops Inc'
