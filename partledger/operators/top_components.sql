-- requires: conformed_events
, per_name AS (
    SELECT component_name, count(DISTINCT (comp_priority, order_uuid)) AS orders FROM conformed_events
    WHERE order_uuid IS NOT NULL AND status IS NOT NULL AND status <> 'RECEIVED'
      AND (NOT comp_priority OR part_no IS NOT NULL) AND component_name IS NOT NULL
    GROUP BY component_name)
SELECT (row_number() OVER (ORDER BY orders DESC, component_name))::INTEGER AS rank, component_name, orders
FROM per_name ORDER BY orders DESC, component_name LIMIT 10
