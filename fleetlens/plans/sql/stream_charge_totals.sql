-- Totals per billing charge over successful rows, with the user and device of its first segment.
SELECT fqdn, charging_id, CAST(count(*) AS BIGINT) AS segments, CAST(sum(num_of_tokens) AS BIGINT) AS tokens,
       min(start_time) AS first_start, max(end_time) AS last_end,
       (array_agg(username ORDER BY start_time, username NULLS FIRST, handsets NULLS FIRST))[1] AS username,
       (array_agg(handsets ORDER BY start_time, username NULLS FIRST, handsets NULLS FIRST))[1] AS handsets
FROM billing_events WHERE status = 'Success'
GROUP BY 1, 2
