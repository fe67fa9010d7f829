SELECT status, date_trunc('month', status_date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE manufacturer_id IS NOT NULL AND part_no IS NOT NULL AND serial_no IS NOT NULL) AS with_attributes
FROM status_log WHERE order_uuid = '00000000-0000-0000-0000-000000000000' GROUP BY ALL
