-- requires: conformed_events
SELECT ordered_by AS requester, count(*)::DOUBLE AS approx_rows
FROM conformed_events WHERE ordered_by IS NOT NULL
GROUP BY ordered_by
HAVING count(*) >= 0.01 * (SELECT count(*) FROM conformed_events WHERE ordered_by IS NOT NULL)
