SELECT 'known_components' AS table_name, 'component_id' AS key_columns, component_id::VARCHAR AS key_value, count(*) AS occurrences
FROM known_components WHERE component_id IS NOT NULL GROUP BY component_id HAVING count(*) > 1
UNION ALL SELECT 'known_components', 'component_name', component_name, count(*) FROM known_components
WHERE component_name IS NOT NULL GROUP BY component_name HAVING count(*) > 1
UNION ALL SELECT 'known_parts', 'part_id', part_id::VARCHAR, count(*) FROM known_parts
WHERE part_id IS NOT NULL GROUP BY part_id HAVING count(*) > 1
UNION ALL SELECT 'known_parts', 'manufacturer_id,part_no', manufacturer_id::VARCHAR || ',' || part_no::VARCHAR, count(*) FROM known_parts
WHERE manufacturer_id IS NOT NULL AND part_no IS NOT NULL GROUP BY manufacturer_id, part_no HAVING count(*) > 1
UNION ALL SELECT 'known_users', 'user_id', user_id::VARCHAR, count(*) FROM known_users
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'known_users', 'user_name', user_name, count(*) FROM known_users
WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(*) > 1
UNION ALL SELECT 'order_facts', 'order_id', order_id::VARCHAR, count(*) FROM order_facts
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_facts', 'supplier_uuid', supplier_uuid, count(*) FROM order_facts
WHERE supplier_uuid IS NOT NULL GROUP BY supplier_uuid HAVING count(*) > 1
