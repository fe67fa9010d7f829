-- requires: warehouse_build
SELECT 'status_log' AS stage, (SELECT count(*) FROM status_log) AS row_count
UNION ALL SELECT 'order_messages', (SELECT count(*) FROM order_messages)
UNION ALL SELECT 'components', (SELECT count(*) FROM comp_dim)
UNION ALL SELECT 'parts', (SELECT count(*) FROM part_dim)
UNION ALL SELECT 'users', (SELECT count(*) FROM user_dim)
UNION ALL SELECT 'orders', (SELECT count(*) FROM orders_fact)
UNION ALL SELECT 'legacy_data', (SELECT count(*) FROM legacy_view)
