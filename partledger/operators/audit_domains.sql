-- requires: conformed_events
SELECT comp_priority, column_name, value, count(*) AS rows FROM (
    SELECT comp_priority, 'status' AS column_name, status AS value FROM conformed_events
    WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'ORDERED', 'SHIPPED', 'RECEIVED')
    UNION ALL
    SELECT comp_priority, 'system_name', system_name FROM conformed_events
    WHERE system_name IS NOT NULL AND system_name NOT IN ('HYDRAULIC', 'ELECTRICAL', 'TRANSMISSION', 'NAVIGATION'))
GROUP BY ALL
