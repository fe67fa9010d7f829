SELECT supplier_uuid, ordered_by FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM known_users u WHERE u.user_id = o.ordered_by)
