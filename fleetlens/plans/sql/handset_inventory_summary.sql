-- Devices per tenant, manufacturer and OS major version.
SELECT fqdn, manufacturer, split_part(os || ' ' || os_version, '.', 1) AS os_major_version,
       CAST(count(*) AS BIGINT) AS devices
FROM handsets GROUP BY 1, 2, 3
