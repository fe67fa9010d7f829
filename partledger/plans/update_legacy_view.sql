-- requires: warehouse_build
, merged AS (
    SELECT n.supplier_uuid, n.component_id, n.part_id, n.serial_no, n.comp_priority, n.ordered_by, n.status, n.status_date FROM orders_fact n
    UNION ALL
    SELECT supplier_uuid, component_id, part_id, serial_no, comp_priority, ordered_by, status, status_date
    FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM orders_fact n WHERE n.supplier_uuid = o.supplier_uuid)
      AND NOT EXISTS (SELECT 1 FROM order_facts p WHERE p.supplier_uuid = o.supplier_uuid AND p.order_id < o.order_id)
),
old_view AS (
    SELECT o.supplier_uuid AS order_uuid, c.component_name, c.system_name, p.manufacturer_id, p.part_no, o.serial_no,
           o.status, o.status_date, u.user_name AS ordered_by, o.comp_priority
    FROM order_facts o JOIN known_components c USING (component_id) JOIN known_parts p USING (part_id)
    JOIN known_users u ON u.user_id = o.ordered_by
    WHERE NOT EXISTS (SELECT 1 FROM order_facts p WHERE p.supplier_uuid = o.supplier_uuid AND p.order_id < o.order_id)
),
new_view AS (
    SELECT o.supplier_uuid AS order_uuid, c.component_name, c.system_name, p.manufacturer_id, p.part_no, o.serial_no,
           o.status, o.status_date, u.user_name AS ordered_by, o.comp_priority
    FROM merged o JOIN comp_dim c USING (component_id) JOIN part_dim p USING (part_id) JOIN user_dim u ON u.user_id = o.ordered_by
)
SELECT n.order_uuid, CASE WHEN o.order_uuid IS NULL THEN 'insert' ELSE 'update' END AS change, n.component_name, n.system_name,
       n.manufacturer_id, n.part_no, n.serial_no, n.status, n.status_date, n.ordered_by, n.comp_priority
FROM (SELECT * FROM new_view EXCEPT SELECT * FROM old_view) n LEFT JOIN old_view o ON o.order_uuid = n.order_uuid
UNION ALL
SELECT o.order_uuid, 'delete', o.component_name, o.system_name, o.manufacturer_id, o.part_no, o.serial_no, o.status,
       o.status_date, o.ordered_by, o.comp_priority
FROM old_view o WHERE o.order_uuid NOT IN (SELECT order_uuid FROM new_view)
