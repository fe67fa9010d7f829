-- requires: staged_messages
SELECT false AS comp_priority, count(*) FILTER (WHERE order_uuid IS NULL) AS null_uuid_rows, count(*) AS rows FROM status_log
UNION ALL
SELECT true, count(*) FILTER (WHERE order_uuid IS NULL), count(*) FROM staged_messages
