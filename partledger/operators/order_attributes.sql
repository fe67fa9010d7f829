-- requires: conformed_events
SELECT DISTINCT comp_priority, order_uuid, manufacturer_id, part_no, serial_no, component_name
FROM conformed_events
WHERE order_uuid IS NOT NULL AND status IS NOT NULL AND status <> 'RECEIVED' AND (NOT comp_priority OR part_no IS NOT NULL)
