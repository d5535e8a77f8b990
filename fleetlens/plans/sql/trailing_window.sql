-- Session log rows of the day before 2024-04-15 12:00 UTC.
SELECT * FROM session_events
WHERE event_time >= TIMESTAMPTZ '2024-04-14 12:00:00+00' AND event_time < TIMESTAMPTZ '2024-04-15 12:00:00+00'
