-- requires: status_timeline
SELECT t.comp_priority, t.status, count(*) AS intervals,
       avg(date_diff('microsecond', t.valid_from, t.valid_to) / 3600000000.0) AS avg_dwell_hours
FROM status_timeline t JOIN kept_orders k ON k.comp_priority = t.comp_priority AND k.order_uuid = t.order_uuid
WHERE t.valid_to IS NOT NULL
GROUP BY t.comp_priority, t.status
