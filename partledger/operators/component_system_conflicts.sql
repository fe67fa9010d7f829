-- requires: conformed_events
SELECT component_name, list_sort(list(DISTINCT system_name)) AS systems, count(*) AS rows
FROM conformed_events WHERE component_name IS NOT NULL AND system_name IS NOT NULL
GROUP BY component_name HAVING count(DISTINCT system_name) >= 2
