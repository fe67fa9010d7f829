-- requires: conformed_events
SELECT e.comp_priority, e.order_uuid, e.status, e.status_date
FROM conformed_events e
JOIN (SELECT comp_priority, order_uuid, max(status_date) AS m FROM conformed_events
      WHERE order_uuid IS NOT NULL GROUP BY ALL) l
  ON l.comp_priority = e.comp_priority AND l.order_uuid = e.order_uuid AND l.m = e.status_date
