-- requires: staged_messages
SELECT msg_offset, order_uuid, status, status_time, received_at,
       date_diff('microsecond', status_time, received_at) / 3600000000.0 AS delay_hours
FROM valid_messages
WHERE status_time IS NOT NULL AND date_diff('microsecond', status_time, received_at) / 3600000000.0 > 24
