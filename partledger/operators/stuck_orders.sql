-- requires: status_timeline
, last_time AS (
    SELECT comp_priority, order_uuid, max(valid_from) AS lv FROM status_timeline GROUP BY comp_priority, order_uuid
)
SELECT t.comp_priority, t.order_uuid, min(t.status) AS status, min(t.valid_from) AS status_date
FROM status_timeline t JOIN last_time l
  ON l.comp_priority = t.comp_priority AND l.order_uuid = t.order_uuid AND l.lv = t.valid_from
GROUP BY t.comp_priority, t.order_uuid
HAVING count(*) = 1 AND min(t.status) <> 'RECEIVED'
   AND min(t.valid_from) < (SELECT max(valid_from) FROM status_timeline) - INTERVAL 30 DAY
