-- requires: conformed_events
SELECT DISTINCT target, value, length(rtrim(value))::INTEGER AS length FROM (
    SELECT 'components.component_name' AS target, component_name AS value, 64 AS lim FROM conformed_events
    UNION ALL SELECT 'components.system_name', system_name, 64 FROM conformed_events
    UNION ALL SELECT 'users.user_name', ordered_by, 32 FROM conformed_events
    UNION ALL SELECT 'orders.supplier_uuid', order_uuid, 36 FROM conformed_events
    UNION ALL SELECT 'orders.status', status, 16 FROM conformed_events)
WHERE value IS NOT NULL AND length(rtrim(value)) > lim
