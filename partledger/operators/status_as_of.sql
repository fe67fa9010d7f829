-- requires: status_timeline
SELECT t.comp_priority, t.order_uuid, t.status, t.valid_from AS status_date
FROM status_timeline t
WHERE t.valid_from = (SELECT max(b.valid_from) FROM status_timeline b
                      WHERE b.comp_priority = t.comp_priority AND b.order_uuid = t.order_uuid
                        AND b.valid_from <= (SELECT max(valid_from) FROM status_timeline))
