-- requires: warehouse_build
SELECT order_id, supplier_uuid, component_id, part_id, serial_no, comp_priority, order_date, ordered_by, status, status_date FROM orders_fact
