-- requires: warehouse_build
SELECT o.order_id, n.supplier_uuid, n.component_id, n.part_id, n.serial_no, n.comp_priority, n.order_date,
       n.ordered_by, n.status, n.status_date
FROM orders_fact n JOIN order_facts o ON o.supplier_uuid = n.supplier_uuid
UNION ALL
SELECT order_id, supplier_uuid, component_id, part_id, serial_no::INTEGER, comp_priority, order_date, ordered_by, status, status_date
FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM orders_fact n WHERE n.supplier_uuid = o.supplier_uuid)
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM order_facts) + row_number() OVER (ORDER BY n.supplier_uuid),
       n.supplier_uuid, n.component_id, n.part_id, n.serial_no, n.comp_priority, n.order_date, n.ordered_by, n.status, n.status_date
FROM orders_fact n WHERE NOT EXISTS (SELECT 1 FROM order_facts o WHERE o.supplier_uuid = n.supplier_uuid)
