-- requires: conformed_events
SELECT lower(order_uuid) AS order_uuid,
    CASE WHEN count(DISTINCT component_name) FILTER (WHERE status <> 'RECEIVED') = 1 THEN min(component_name) FILTER (WHERE status <> 'RECEIVED') END AS component_name,
    CASE WHEN count(DISTINCT system_name) FILTER (WHERE status <> 'RECEIVED') = 1 THEN min(system_name) FILTER (WHERE status <> 'RECEIVED') END AS system_name,
    CASE WHEN count(DISTINCT manufacturer_id) FILTER (WHERE status <> 'RECEIVED') = 1 THEN min(manufacturer_id) FILTER (WHERE status <> 'RECEIVED') END AS manufacturer_id,
    CASE WHEN count(DISTINCT part_no) FILTER (WHERE status <> 'RECEIVED') = 1 THEN min(part_no) FILTER (WHERE status <> 'RECEIVED') END AS part_no,
    CASE WHEN count(DISTINCT serial_no) FILTER (WHERE status <> 'RECEIVED') = 1 THEN min(serial_no) FILTER (WHERE status <> 'RECEIVED') END AS serial_no,
    CASE WHEN count(DISTINCT ordered_by) FILTER (WHERE status = CASE WHEN comp_priority THEN 'ORDERED' ELSE 'PENDING' END) = 1 THEN min(ordered_by) FILTER (WHERE status = CASE WHEN comp_priority THEN 'ORDERED' ELSE 'PENDING' END) END AS ordered_by,
    bool_or(comp_priority) AS comp_priority,
    min(status_date) FILTER (WHERE status = 'ORDERED') AS order_date,
    arg_max(status, (status_date, list_position(['PENDING', 'ORDERED', 'SHIPPED', 'RECEIVED'], status)))
        FILTER (WHERE status_date IS NOT NULL AND status IN ('PENDING', 'ORDERED', 'SHIPPED', 'RECEIVED')) AS status,
    max(status_date) FILTER (WHERE status IN ('PENDING', 'ORDERED', 'SHIPPED', 'RECEIVED')) AS status_date,
    list_filter([
        CASE WHEN count(DISTINCT component_name) FILTER (WHERE status <> 'RECEIVED') > 1 THEN 'component_name' END,
        CASE WHEN count(DISTINCT manufacturer_id) FILTER (WHERE status <> 'RECEIVED') > 1 THEN 'manufacturer_id' END,
        CASE WHEN count(DISTINCT ordered_by) FILTER (WHERE status = CASE WHEN comp_priority THEN 'ORDERED' ELSE 'PENDING' END) > 1 THEN 'ordered_by' END,
        CASE WHEN count(DISTINCT part_no) FILTER (WHERE status <> 'RECEIVED') > 1 THEN 'part_no' END,
        CASE WHEN count(DISTINCT serial_no) FILTER (WHERE status <> 'RECEIVED') > 1 THEN 'serial_no' END,
        CASE WHEN count(DISTINCT system_name) FILTER (WHERE status <> 'RECEIVED') > 1 THEN 'system_name' END], lambda x: x IS NOT NULL) AS disputed
FROM conformed_events
WHERE order_uuid IS NOT NULL AND order_uuid <> '00000000-0000-0000-0000-000000000000'
GROUP BY lower(order_uuid)
