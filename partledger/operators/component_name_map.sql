-- requires: staged_messages
SELECT raw_name, lower(replace(replace(raw_name, ' ', '_'), '-', '_')) AS clean_name,
       count(*) FILTER (WHERE NOT p) AS batch_rows, count(*) FILTER (WHERE p) AS message_rows
FROM (SELECT component_name AS raw_name, false AS p FROM status_log
      UNION ALL SELECT component_name, true FROM staged_messages)
WHERE raw_name IS NOT NULL GROUP BY raw_name
