SELECT (row_number() OVER (ORDER BY rows DESC, order_uuid))::INTEGER AS rank, order_uuid, rows,
       rows / (SELECT count(*) FROM status_log)::DOUBLE AS share
FROM (SELECT order_uuid, count(*) AS rows FROM status_log WHERE order_uuid IS NOT NULL GROUP BY order_uuid)
ORDER BY rows DESC, order_uuid LIMIT 10
