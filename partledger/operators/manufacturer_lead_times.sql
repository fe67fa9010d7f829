-- requires: status_timeline
, cycles AS (
    SELECT comp_priority, order_uuid,
           date_diff('microsecond', min(valid_from) FILTER (WHERE status = 'ORDERED'),
                     min(valid_from) FILTER (WHERE status = 'RECEIVED')) / 86400000000.0 AS cycle_days
    FROM status_timeline GROUP BY comp_priority, order_uuid
    HAVING count(*) FILTER (WHERE status = 'ORDERED') = 1 AND count(*) FILTER (WHERE status = 'RECEIVED') >= 1
),
single AS (
    SELECT comp_priority, order_uuid, min(manufacturer_id) AS manufacturer_id FROM (
        SELECT DISTINCT comp_priority, order_uuid, manufacturer_id, part_no, serial_no, component_name
        FROM conformed_events
        WHERE order_uuid IS NOT NULL AND status IS NOT NULL AND status <> 'RECEIVED'
          AND (NOT comp_priority OR part_no IS NOT NULL))
    GROUP BY comp_priority, order_uuid HAVING count(*) = 1
)
SELECT s.manufacturer_id, count(*) AS orders, avg(c.cycle_days) AS avg_cycle_days
FROM cycles c JOIN single s ON s.comp_priority = c.comp_priority AND s.order_uuid = c.order_uuid
WHERE s.manufacturer_id IS NOT NULL
GROUP BY s.manufacturer_id
