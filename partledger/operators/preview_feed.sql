SELECT * FROM status_log
ORDER BY order_uuid NULLS FIRST, component_name NULLS FIRST, system_name NULLS FIRST, manufacturer_id NULLS FIRST,
         part_no NULLS FIRST, serial_no NULLS FIRST, status NULLS FIRST, status_date NULLS FIRST, ordered_by NULLS FIRST
LIMIT 5
