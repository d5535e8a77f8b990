-- Cursor per active tenant after the 2024-03-01 run.
WITH tenants_now AS (
  SELECT DISTINCT lower(url) AS fqdn, host_ip_address, tz, last_sync FROM tenants
  WHERE validity = 'Y' AND env_stat = 'production' AND sfname <> 'Fleetops Inc'),
status AS (
  SELECT fqdn, chunk,
         bool_or(CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                      THEN coalesce(json_type(body, '$.result') = 'BOOLEAN'
                                    AND json_extract_string(body, '$.result') = 'true', false)
                      ELSE false END) AS accepted
  FROM upload_receipts WHERE run_date = DATE '2024-03-01' GROUP BY 1, 2),
per_tenant AS (
  SELECT t.fqdn, t.last_sync,
         coalesce((SELECT max(chunk) + 1 FROM status s WHERE s.fqdn = t.fqdn), 0) AS chunks,
         (SELECT count(DISTINCT chunk) FROM status s WHERE s.fqdn = t.fqdn AND s.accepted AND s.chunk >= 0) AS ok_chunks
  FROM tenants_now t)
SELECT fqdn, last_sync AS old_sync, CAST(chunks AS BIGINT) AS chunks,
       CASE WHEN ok_chunks = chunks THEN DATE '2024-03-01' ELSE last_sync END AS new_sync
FROM per_tenant
