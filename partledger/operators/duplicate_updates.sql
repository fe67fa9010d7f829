SELECT order_uuid, component_name, system_name, manufacturer_id, part_no, serial_no, status, status_date,
       ordered_by, count(*) AS copies
FROM status_log GROUP BY ALL HAVING count(*) > 1
