-- requires: warehouse_build
SELECT 'order_date' AS audit, supplier_uuid FROM orders_fact WHERE order_date IS NULL
UNION ALL SELECT 'part', supplier_uuid FROM orders_fact o WHERE NOT EXISTS (SELECT 1 FROM part_dim p WHERE p.part_id = o.part_id)
UNION ALL SELECT 'component', supplier_uuid FROM orders_fact o WHERE NOT EXISTS (SELECT 1 FROM comp_dim c WHERE c.component_id = o.component_id)
UNION ALL SELECT 'user', supplier_uuid FROM orders_fact o WHERE NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.user_id = o.ordered_by)
