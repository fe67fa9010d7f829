SELECT 'components' AS table_name, count(*) AS row_count, coalesce(max(component_id), 0) + 1 AS next_key FROM known_components
UNION ALL SELECT 'parts', count(*), coalesce(max(part_id), 0) + 1 FROM known_parts
UNION ALL SELECT 'users', count(*), coalesce(max(user_id), 0) + 1 FROM known_users
UNION ALL SELECT 'orders', count(*), coalesce(max(order_id), 0) + 1 FROM order_facts
