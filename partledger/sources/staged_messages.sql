-- provides: staged_messages
-- Messages in DuckDB terms: one copy of each payload (lowest offset), parsed as JSON,
-- judged in reason order, and flattened to one row per detail record.
dedup AS (
    SELECT min(msg_offset) AS msg_offset, arg_min(received_at, msg_offset) AS received_at, payload
    FROM order_messages
    GROUP BY payload
),
parsed AS (
    SELECT *, try_cast(payload AS JSON) AS j FROM dedup
),
shaped AS (
    SELECT *,
        json_type(j, '$.details') AS details_type,
        CASE
            WHEN json_type(j, '$.details') IS NULL OR json_type(j, '$.details') = 'NULL' THEN [NULL::JSON]
            WHEN json_type(j, '$.details') = 'OBJECT' THEN [json_extract(j, '$.details')]
            WHEN json_type(j, '$.details') = 'ARRAY' THEN json_extract(j, '$.details[*]')
        END AS records,
        json_extract_string(j, '$.datetime') AS datetime_text
    FROM parsed
),
judged AS (
    SELECT *,
        CASE
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
            WHEN json_extract(j, '$.order_uuid') IS NULL OR json_extract(j, '$.datetime') IS NULL
                 OR json_extract(j, '$.status') IS NULL THEN 'missing_field'
            WHEN json_type(j, '$.datetime') <> 'NULL'
                 AND (NOT coalesce(regexp_full_match(datetime_text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
                      OR try_strptime(datetime_text, '%m-%d-%Y %H:%M:%S') IS NULL) THEN 'bad_datetime'
            WHEN NOT (details_type IS NULL OR details_type IN ('NULL', 'OBJECT')
                      OR (details_type = 'ARRAY'
                          AND coalesce(list_bool_and(list_transform(records, lambda x: coalesce(json_type(x) = 'OBJECT', false))), true)))
                 THEN 'bad_details'
            WHEN NOT coalesce(list_bool_and(list_transform(records, lambda r:
                    (json_type(r, '$.manufacturer_id') IS NULL OR json_type(r, '$.manufacturer_id') IN ('NULL', 'UBIGINT', 'BIGINT')
                     OR (json_type(r, '$.manufacturer_id') = 'DOUBLE'
                         AND json_extract(r, '$.manufacturer_id')::DOUBLE = floor(json_extract(r, '$.manufacturer_id')::DOUBLE)))
                    AND (json_type(r, '$.part_number') IS NULL OR json_type(r, '$.part_number') IN ('NULL', 'UBIGINT', 'BIGINT')
                     OR (json_type(r, '$.part_number') = 'DOUBLE'
                         AND json_extract(r, '$.part_number')::DOUBLE = floor(json_extract(r, '$.part_number')::DOUBLE)))
                    AND (json_type(r, '$.serial_number') IS NULL OR json_type(r, '$.serial_number') IN ('NULL', 'UBIGINT', 'BIGINT')
                     OR (json_type(r, '$.serial_number') = 'DOUBLE'
                         AND json_extract(r, '$.serial_number')::DOUBLE = floor(json_extract(r, '$.serial_number')::DOUBLE)))
                 )), true) THEN 'bad_number'
        END AS reason
    FROM shaped
),
valid_messages AS (
    SELECT msg_offset, received_at,
        json_extract_string(j, '$.order_uuid') AS order_uuid,
        json_extract_string(j, '$.status') AS status,
        strptime(datetime_text, '%m-%d-%Y %H:%M:%S')::TIMESTAMP AS status_time,
        records
    FROM judged WHERE reason IS NULL
),
staged_messages AS (
    SELECT msg_offset, element::INTEGER AS element, order_uuid, status_time, status,
        json_extract_string(r, '$.component_name') AS component_name,
        json_extract_string(r, '$.system_name') AS system_name,
        CAST(json_extract(r, '$.manufacturer_id')::DOUBLE AS BIGINT) AS manufacturer_id,
        CAST(json_extract(r, '$.part_number')::DOUBLE AS BIGINT) AS part_number,
        CAST(json_extract(r, '$.serial_number')::DOUBLE AS BIGINT) AS serial_number,
        json_extract_string(r, '$.ordered_by') AS ordered_by
    FROM (
        SELECT msg_offset, order_uuid, status_time, status,
            unnest(records) AS r, unnest(range(len(records))) AS element
        FROM valid_messages
    )
)
