-- requires: status_timeline
SELECT comp_priority, order_uuid, ordered_at, received_at,
       date_diff('microsecond', ordered_at, received_at) / 86400000000.0 AS cycle_days
FROM (
    SELECT comp_priority, order_uuid,
           min(valid_from) FILTER (WHERE status = 'ORDERED') AS ordered_at,
           min(valid_from) FILTER (WHERE status = 'RECEIVED') AS received_at
    FROM status_timeline GROUP BY comp_priority, order_uuid
    HAVING count(*) FILTER (WHERE status = 'ORDERED') = 1 AND count(*) FILTER (WHERE status = 'RECEIVED') >= 1
)
