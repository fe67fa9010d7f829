-- requires: conformed_events
SELECT comp_priority, order_uuid, status_date AS ordered_at FROM conformed_events WHERE status = 'ORDERED' AND order_uuid IS NOT NULL
