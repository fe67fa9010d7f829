-- requires: conformed_events
SELECT ordered_by AS name, count(*) AS rows FROM conformed_events WHERE ordered_by IS NOT NULL
GROUP BY ordered_by HAVING bool_and(coalesce(status = 'RECEIVED', false))
