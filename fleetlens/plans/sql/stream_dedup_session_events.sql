-- The session log with rows landed twice kept once.
SELECT DISTINCT * FROM session_events
