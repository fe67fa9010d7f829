-- requires: staged_messages
SELECT raw_name,
       CASE WHEN strpos(raw_name, ',') > 0
            THEN lower(substr(raw_name, strpos(raw_name, ',') + 2) || '.' || substr(raw_name, 1, strpos(raw_name, ',') - 1))
            ELSE lower(replace(raw_name, ' ', '.')) END AS clean_name,
       count(*) AS rows, count(*) FILTER (WHERE status = 'RECEIVED') AS received_rows
FROM (SELECT ordered_by AS raw_name, status FROM status_log
      UNION ALL SELECT ordered_by, status FROM staged_messages)
WHERE raw_name IS NOT NULL GROUP BY raw_name
