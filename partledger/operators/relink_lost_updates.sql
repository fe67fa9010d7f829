-- requires: conformed_events
, owned AS (
    SELECT DISTINCT manufacturer_id, part_no, serial_no, lower(order_uuid) AS owner
    FROM conformed_events
    WHERE order_uuid <> '00000000-0000-0000-0000-000000000000' AND status <> 'RECEIVED'
        AND manufacturer_id IS NOT NULL AND part_no IS NOT NULL AND serial_no IS NOT NULL
)
SELECT l.manufacturer_id, l.part_no, l.serial_no, l.status, l.status_date,
    (SELECT count(*) FROM owned o WHERE (o.manufacturer_id, o.part_no, o.serial_no) = (l.manufacturer_id, l.part_no, l.serial_no)) AS owners,
    (SELECT CASE WHEN count(*) = 1 THEN min(owner) END FROM owned o
     WHERE (o.manufacturer_id, o.part_no, o.serial_no) = (l.manufacturer_id, l.part_no, l.serial_no)) AS order_uuid
FROM status_log l
WHERE l.order_uuid = '00000000-0000-0000-0000-000000000000'
