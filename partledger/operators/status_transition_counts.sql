-- requires: status_timeline
SELECT a.comp_priority, a.status AS from_status, b.status AS to_status, count(*) AS transitions
FROM status_timeline a
JOIN kept_orders k ON k.comp_priority = a.comp_priority AND k.order_uuid = a.order_uuid
JOIN status_timeline b ON b.comp_priority = a.comp_priority AND b.order_uuid = a.order_uuid AND b.valid_from = a.valid_to
GROUP BY a.comp_priority, a.status, b.status
