SELECT column_name, data_type, non_null, rows FROM (
    SELECT 1 AS position, 'order_uuid' AS column_name, 'string' AS data_type, count(order_uuid) AS non_null, count(*) AS rows FROM status_log
    UNION ALL SELECT 2, 'component_name', 'string', count(component_name), count(*) FROM status_log
    UNION ALL SELECT 3, 'system_name', 'string', count(system_name), count(*) FROM status_log
    UNION ALL SELECT 4, 'manufacturer_id', 'bigint', count(manufacturer_id), count(*) FROM status_log
    UNION ALL SELECT 5, 'part_no', 'bigint', count(part_no), count(*) FROM status_log
    UNION ALL SELECT 6, 'serial_no', 'bigint', count(serial_no), count(*) FROM status_log
    UNION ALL SELECT 7, 'status', 'string', count(status), count(*) FROM status_log
    UNION ALL SELECT 8, 'status_date', 'timestamp_ntz', count(status_date), count(*) FROM status_log
    UNION ALL SELECT 9, 'ordered_by', 'string', count(ordered_by), count(*) FROM status_log
)
