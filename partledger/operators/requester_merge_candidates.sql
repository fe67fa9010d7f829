-- requires: conformed_events
, names AS (
    SELECT DISTINCT ordered_by AS name,
        list_sort(list_filter(string_split_regex(lower(ordered_by), '[^\p{L}]+'), lambda t: t <> '')) AS tokens
    FROM conformed_events WHERE ordered_by IS NOT NULL
),
listed AS (
    SELECT DISTINCT comp_priority, order_uuid, ordered_by AS name FROM conformed_events
    WHERE order_uuid <> '00000000-0000-0000-0000-000000000000' AND ordered_by IS NOT NULL AND status <> 'RECEIVED'
)
SELECT a.name AS name_a, b.name AS name_b, len(a.tokens) > 0 AND a.tokens = b.tokens AS same_tokens,
    (SELECT count(*) FROM listed x JOIN listed y USING (comp_priority, order_uuid)
     WHERE x.name = a.name AND y.name = b.name) AS shared_orders
FROM names a JOIN names b ON a.name < b.name
WHERE same_tokens OR shared_orders > 0
