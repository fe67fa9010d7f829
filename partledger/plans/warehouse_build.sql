-- provides: warehouse_build
-- requires: conformed_events
-- Dimensions, order fold and fact in DuckDB terms, written with joins and window numbering.
comp_pairs AS (
    SELECT DISTINCT component_name, system_name, CASE WHEN comp_priority THEN 0 ELSE 1 END AS feed
    FROM conformed_events WHERE component_name IS NOT NULL
),
comp_feed AS (
    SELECT component_name, feed, count(*) AS systems, min(system_name) AS system_name
    FROM comp_pairs GROUP BY component_name, feed
),
comp_new AS (
    SELECT f.component_name, f.system_name
    FROM comp_feed f
    JOIN (SELECT component_name, min(feed) AS feed FROM comp_feed GROUP BY component_name) d
      ON d.component_name = f.component_name AND d.feed = f.feed
    WHERE f.systems = 1 AND length(rtrim(f.component_name)) <= 64
      AND NOT EXISTS (SELECT 1 FROM known_components k WHERE k.component_name = f.component_name)
),
comp_dim AS (
    SELECT component_id, component_name, system_name FROM known_components
    UNION ALL
    SELECT (SELECT coalesce(max(component_id), 0) FROM known_components)
           + row_number() OVER (ORDER BY component_name), component_name, system_name
    FROM comp_new
),
part_new AS (
    SELECT manufacturer_id, part_no FROM (
        SELECT DISTINCT manufacturer_id, part_no FROM conformed_events e
        WHERE manufacturer_id IS NOT NULL AND part_no IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM known_parts k WHERE k.manufacturer_id = e.manufacturer_id AND k.part_no = e.part_no))
    UNION ALL
    SELECT manufacturer_id, part_no FROM (
        SELECT DISTINCT manufacturer_id, part_no, comp_priority FROM conformed_events
        WHERE manufacturer_id IS NOT NULL AND part_no IS NULL)
),
part_dim AS (
    SELECT part_id, manufacturer_id::INTEGER AS manufacturer_id, part_no::INTEGER AS part_no FROM known_parts
    UNION ALL
    SELECT (SELECT coalesce(max(part_id), 0) FROM known_parts)
           + row_number() OVER (ORDER BY manufacturer_id ASC, part_no ASC NULLS LAST),
           manufacturer_id::INTEGER, part_no::INTEGER
    FROM part_new
    WHERE manufacturer_id BETWEEN -2147483648 AND 2147483647
      AND (part_no IS NULL OR part_no BETWEEN -2147483648 AND 2147483647)
),
user_new AS (
    SELECT DISTINCT ordered_by AS user_name FROM conformed_events e
    WHERE ordered_by IS NOT NULL AND length(rtrim(ordered_by)) <= 32
      AND NOT EXISTS (SELECT 1 FROM known_users k WHERE k.user_name = e.ordered_by)
),
user_dim AS (
    SELECT user_id, user_name FROM known_users
    UNION ALL
    SELECT (SELECT coalesce(max(user_id), 0) FROM known_users) + row_number() OVER (ORDER BY user_name), user_name
    FROM user_new
),
ev AS (
    SELECT * FROM conformed_events WHERE order_uuid IS NOT NULL
),
tuples AS (
    SELECT DISTINCT comp_priority, order_uuid, manufacturer_id, part_no, serial_no, component_name FROM ev
    WHERE status IS NOT NULL AND status <> 'RECEIVED' AND (NOT comp_priority OR part_no IS NOT NULL)
),
tuple_counts AS (
    SELECT comp_priority, order_uuid, count(*) AS attribute_tuples FROM tuples GROUP BY comp_priority, order_uuid
),
reqs AS (
    SELECT DISTINCT e.comp_priority, e.order_uuid, e.ordered_by AS requester, u.user_id
    FROM ev e JOIN user_dim u ON u.user_name = e.ordered_by
    WHERE e.status IS NOT NULL AND e.status <> 'RECEIVED'
),
req_counts AS (
    SELECT comp_priority, order_uuid, count(*) AS requesters, min(user_id) AS user_id
    FROM reqs GROUP BY comp_priority, order_uuid
),
ordered AS (
    SELECT comp_priority, order_uuid, count(*) AS ordered_rows, min(status_date) AS order_date
    FROM ev WHERE status = 'ORDERED' GROUP BY comp_priority, order_uuid
),
last_time AS (
    SELECT comp_priority, order_uuid, max(status_date) AS status_date FROM ev GROUP BY comp_priority, order_uuid
),
latest AS (
    SELECT e.comp_priority, e.order_uuid, count(*) AS latest_rows, min(e.status) AS status,
           min(e.status_date) AS status_date
    FROM ev e JOIN last_time l
      ON e.comp_priority = l.comp_priority AND e.order_uuid = l.order_uuid AND e.status_date = l.status_date
    GROUP BY e.comp_priority, e.order_uuid
),
folded AS (
    SELECT t.comp_priority, t.order_uuid, t.attribute_tuples,
           coalesce(o.ordered_rows, 0) AS ordered_rows, o.order_date,
           coalesce(r.requesters, 0) AS requesters, r.user_id,
           coalesce(l.latest_rows, 0) AS latest_rows, l.status, l.status_date
    FROM tuple_counts t
    LEFT JOIN ordered o ON o.comp_priority = t.comp_priority AND o.order_uuid = t.order_uuid
    LEFT JOIN req_counts r ON r.comp_priority = t.comp_priority AND r.order_uuid = t.order_uuid
    LEFT JOIN latest l ON l.comp_priority = t.comp_priority AND l.order_uuid = t.order_uuid
),
loadable AS (
    SELECT * FROM folded
    WHERE attribute_tuples = 1 AND ordered_rows <= 1 AND requesters <= 1 AND latest_rows <= 1
),
both_feeds AS (
    SELECT l.order_uuid FROM loadable l
    JOIN tuples t ON t.comp_priority = l.comp_priority AND t.order_uuid = l.order_uuid
    WHERE t.serial_no IS NULL OR t.serial_no BETWEEN -2147483648 AND 2147483647
    GROUP BY l.order_uuid HAVING count(*) > 1
),
fact_rows AS (
    SELECT l.order_uuid AS supplier_uuid, c.component_id, p.part_id, t.serial_no::INTEGER AS serial_no,
           l.comp_priority, l.order_date, l.user_id AS ordered_by, l.status, l.status_date
    FROM loadable l
    JOIN tuples t ON t.comp_priority = l.comp_priority AND t.order_uuid = l.order_uuid
    LEFT JOIN comp_dim c ON c.component_name = t.component_name
    LEFT JOIN part_dim p ON p.manufacturer_id = t.manufacturer_id AND p.part_no = t.part_no
    WHERE t.serial_no IS NULL OR t.serial_no BETWEEN -2147483648 AND 2147483647
),
orders_fact AS (
    SELECT row_number() OVER (ORDER BY supplier_uuid) AS order_id, *
    FROM fact_rows WHERE supplier_uuid NOT IN (SELECT order_uuid FROM both_feeds)
),
legacy_view AS (
    SELECT o.supplier_uuid AS order_uuid, c.component_name, c.system_name, p.manufacturer_id, p.part_no,
           o.serial_no, o.status, o.status_date, u.user_name AS ordered_by, o.comp_priority
    FROM orders_fact o
    JOIN comp_dim c ON c.component_id = o.component_id
    JOIN part_dim p ON p.part_id = o.part_id
    JOIN user_dim u ON u.user_id = o.ordered_by
)
