-- requires: conformed_events
SELECT manufacturer_id, part_no, serial_no, count(DISTINCT (comp_priority, order_uuid)) AS orders
FROM conformed_events
WHERE order_uuid IS NOT NULL AND status IS NOT NULL AND status <> 'RECEIVED' AND (NOT comp_priority OR part_no IS NOT NULL)
  AND manufacturer_id IS NOT NULL AND part_no IS NOT NULL AND serial_no IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (comp_priority, order_uuid)) >= 2
