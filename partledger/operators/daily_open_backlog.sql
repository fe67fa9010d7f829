-- requires: status_timeline
, days AS (
    SELECT unnest(generate_series((SELECT min(valid_from)::DATE FROM status_timeline)::TIMESTAMP,
                                  (SELECT max(valid_from)::DATE FROM status_timeline)::TIMESTAMP,
                                  INTERVAL 1 DAY))::DATE AS day
),
per_time AS (
    SELECT comp_priority, order_uuid, valid_from, bool_or(status = 'RECEIVED') AS received
    FROM status_timeline GROUP BY comp_priority, order_uuid, valid_from
),
state AS (
    SELECT d.day, p.comp_priority, p.order_uuid, arg_max(p.received, p.valid_from) AS received
    FROM days d JOIN per_time p ON p.valid_from < d.day + INTERVAL 1 DAY
    GROUP BY d.day, p.comp_priority, p.order_uuid
)
SELECT d.day, f.comp_priority, count(s.order_uuid) FILTER (WHERE NOT s.received) AS open_orders
FROM days d CROSS JOIN (SELECT unnest([false, true]) AS comp_priority) f
LEFT JOIN state s ON s.day = d.day AND s.comp_priority = f.comp_priority
GROUP BY d.day, f.comp_priority
