-- requires: warehouse_build
, signed AS (
    SELECT user_id, user_name,
           list_sort(list_filter(regexp_split_to_array(lower(user_name), '[^\p{L}]+'), lambda t: t <> '')) AS words
    FROM user_dim
),
grouped AS (
    SELECT user_id, user_name, min(user_id) OVER (PARTITION BY words) AS kept_id FROM signed WHERE len(words) > 0
)
SELECT g.user_id, g.user_name, g.kept_id, k.user_name AS kept_name,
       (SELECT count(*) FROM orders_fact o WHERE o.ordered_by = g.user_id) AS moved_orders
FROM grouped g JOIN user_dim k ON k.user_id = g.kept_id
WHERE g.user_id <> g.kept_id
