-- requires: warehouse_build
SELECT n.supplier_uuid,
       CASE WHEN o.supplier_uuid IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.status AS old_status, o.status_date AS old_status_date, n.status AS new_status, n.status_date AS new_status_date
FROM orders_fact n LEFT JOIN order_facts o ON o.supplier_uuid = n.supplier_uuid
WHERE o.supplier_uuid IS NULL
   OR n.component_id IS DISTINCT FROM o.component_id OR n.part_id IS DISTINCT FROM o.part_id
   OR n.serial_no IS DISTINCT FROM o.serial_no OR n.comp_priority IS DISTINCT FROM o.comp_priority
   OR n.order_date IS DISTINCT FROM o.order_date OR n.ordered_by IS DISTINCT FROM o.ordered_by
   OR n.status IS DISTINCT FROM o.status OR n.status_date IS DISTINCT FROM o.status_date
