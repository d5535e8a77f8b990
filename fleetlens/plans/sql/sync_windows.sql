-- Export window per active tenant up to 2024-07-01.
SELECT fqdn, tz, coalesce(last_sync, DATE '2017-01-01') AS window_start, DATE '2024-07-01' AS window_end
FROM (SELECT DISTINCT lower(url) AS fqdn, host_ip_address AS ip, tz, last_sync
      FROM tenants
      WHERE validity = 'Y' AND env_stat = 'production' AND sfname <> 'Fleetops Inc')
