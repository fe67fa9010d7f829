-- provides: conformed_events
-- requires: staged_messages
-- Both feeds in one event schema, with the two name-cleaning rules written out.
conformed_events AS (
    SELECT false AS comp_priority, order_uuid, status, status_date,
        lower(replace(replace(component_name, ' ', '_'), '-', '_')) AS component_name,
        system_name, manufacturer_id, part_no, serial_no,
        CASE WHEN strpos(ordered_by, ',') > 0
             THEN lower(substr(ordered_by, strpos(ordered_by, ',') + 2) || '.' || substr(ordered_by, 1, strpos(ordered_by, ',') - 1))
             ELSE lower(replace(ordered_by, ' ', '.')) END AS ordered_by,
        ordered_by AS raw_ordered_by
    FROM status_log
    UNION ALL
    SELECT true, order_uuid, status, status_time,
        lower(replace(replace(component_name, ' ', '_'), '-', '_')),
        system_name, manufacturer_id, part_number, serial_number,
        CASE WHEN strpos(ordered_by, ',') > 0
             THEN lower(substr(ordered_by, strpos(ordered_by, ',') + 2) || '.' || substr(ordered_by, 1, strpos(ordered_by, ',') - 1))
             ELSE lower(replace(ordered_by, ' ', '.')) END,
        ordered_by
    FROM staged_messages
)
