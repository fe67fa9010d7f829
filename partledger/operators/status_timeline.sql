-- provides: status_timeline
-- requires: conformed_events
-- Distinct (feed, order, status, time) rows with the next greater distinct time of the order.
tl_rows AS (
    SELECT DISTINCT comp_priority, order_uuid, status, status_date AS valid_from FROM conformed_events
    WHERE order_uuid IS NOT NULL AND status IS NOT NULL AND status_date IS NOT NULL
),
tl_next AS (
    SELECT comp_priority, order_uuid, valid_from,
           lead(valid_from) OVER (PARTITION BY comp_priority, order_uuid ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT comp_priority, order_uuid, valid_from FROM tl_rows)
),
status_timeline AS (
    SELECT r.comp_priority, r.order_uuid, r.status, r.valid_from, n.valid_to
    FROM tl_rows r JOIN tl_next n
      ON n.comp_priority = r.comp_priority AND n.order_uuid = r.order_uuid AND n.valid_from = r.valid_from
),
kept_orders AS (
    SELECT comp_priority, order_uuid FROM status_timeline GROUP BY comp_priority, order_uuid
    HAVING count(*) = count(DISTINCT valid_from)
)
