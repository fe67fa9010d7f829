-- requires: staged_messages
SELECT order_uuid, count(*) FILTER (WHERE NOT p) AS batch_rows, count(*) FILTER (WHERE p) AS message_rows
FROM (SELECT order_uuid, false AS p FROM status_log UNION ALL SELECT order_uuid, true FROM staged_messages)
WHERE order_uuid IS NOT NULL GROUP BY order_uuid
HAVING count(*) FILTER (WHERE NOT p) > 0 AND count(*) FILTER (WHERE p) > 0
