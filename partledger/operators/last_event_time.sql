-- requires: conformed_events
SELECT comp_priority, order_uuid, max(status_date) AS last_time FROM conformed_events WHERE order_uuid IS NOT NULL GROUP BY comp_priority, order_uuid
