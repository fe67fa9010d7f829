SELECT order_id, 'component_id' AS column_name, component_id AS key_value FROM order_facts o
WHERE component_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_components c WHERE c.component_id = o.component_id)
UNION ALL
SELECT order_id, 'part_id', part_id FROM order_facts o
WHERE part_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_parts p WHERE p.part_id = o.part_id)
UNION ALL
SELECT order_id, 'ordered_by', ordered_by FROM order_facts o
WHERE ordered_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_users u WHERE u.user_id = o.ordered_by)
