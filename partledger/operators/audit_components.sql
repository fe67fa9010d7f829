SELECT supplier_uuid, component_id FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM known_components c WHERE c.component_id = o.component_id)
