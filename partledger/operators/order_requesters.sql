-- requires: conformed_events
SELECT DISTINCT comp_priority, order_uuid, ordered_by AS requester FROM conformed_events
WHERE order_uuid IS NOT NULL AND ordered_by IS NOT NULL AND status IS NOT NULL AND status <> 'RECEIVED'
