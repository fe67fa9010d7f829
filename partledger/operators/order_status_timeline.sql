-- requires: conformed_events
SELECT comp_priority, order_uuid, status, valid_from,
       (SELECT min(d.status_date) FROM conformed_events d
        WHERE d.comp_priority = t.comp_priority AND d.order_uuid = t.order_uuid
          AND d.status IS NOT NULL AND d.status_date > t.valid_from) AS valid_to
FROM (SELECT DISTINCT comp_priority, order_uuid, status, status_date AS valid_from FROM conformed_events
      WHERE order_uuid IS NOT NULL AND status IS NOT NULL AND status_date IS NOT NULL) t
