-- Accepted when any reply is a JSON object whose top-level result is boolean true.
SELECT fqdn, run_date, chunk,
       bool_or(CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                    THEN coalesce(json_type(body, '$.result') = 'BOOLEAN'
                                  AND json_extract_string(body, '$.result') = 'true', false)
                    ELSE false END) AS accepted,
       CAST(count(*) AS BIGINT) AS receipts, max(received_at) AS last_received
FROM upload_receipts GROUP BY 1, 2, 3
