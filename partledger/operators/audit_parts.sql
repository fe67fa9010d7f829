SELECT supplier_uuid, part_id FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM known_parts p WHERE p.part_id = o.part_id)
