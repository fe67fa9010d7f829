-- requires: conformed_events
SELECT * FROM conformed_events
