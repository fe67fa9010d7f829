-- requires: warehouse_build
SELECT DISTINCT 'component' AS kind, component_name AS source_key FROM conformed_events e
WHERE component_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comp_dim c WHERE c.component_name = e.component_name)
UNION ALL
SELECT DISTINCT 'user', ordered_by FROM conformed_events e
WHERE ordered_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.user_name = e.ordered_by)
UNION ALL
SELECT DISTINCT 'part', manufacturer_id::VARCHAR || ',' || coalesce(part_no::VARCHAR, 'null') FROM conformed_events e
WHERE manufacturer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM part_dim p WHERE p.manufacturer_id = e.manufacturer_id AND p.part_no IS NOT DISTINCT FROM e.part_no)
UNION ALL
SELECT DISTINCT 'order', order_uuid FROM conformed_events e
WHERE order_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_fact o WHERE o.supplier_uuid = e.order_uuid)
