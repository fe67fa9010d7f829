-- requires: conformed_events
SELECT comp_priority, status, status_date, component_name, manufacturer_id, part_no, serial_no, ordered_by
FROM conformed_events
WHERE order_uuid = (SELECT order_uuid FROM conformed_events WHERE order_uuid IS NOT NULL
                    GROUP BY order_uuid ORDER BY count(*) DESC, order_uuid LIMIT 1)
