-- requires: conformed_events
SELECT comp_priority, date_trunc('month', first_at)::DATE AS month, count(*) AS orders FROM (
    SELECT comp_priority, order_uuid, min(status_date) AS first_at FROM conformed_events
    WHERE status = 'ORDERED' AND order_uuid IS NOT NULL AND status_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL
