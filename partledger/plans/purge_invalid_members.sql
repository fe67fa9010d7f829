SELECT 'part' AS member_type, part_id AS member_id, 'deleted' AS outcome,
       (SELECT count(*) FROM order_facts o WHERE o.part_id = p.part_id) AS orders
FROM known_parts p WHERE manufacturer_id IS NULL OR part_no IS NULL
UNION ALL
SELECT 'user', user_id, CASE WHEN orders > 0 THEN 'refused' ELSE 'deleted' END, orders
FROM (SELECT user_id, user_name, (SELECT count(*) FROM order_facts o WHERE o.ordered_by = u.user_id) AS orders FROM known_users u)
WHERE NOT regexp_full_match(user_name, '\p{Ll}+([''-]\p{Ll}+)*\.\p{Ll}+([''-]\p{Ll}+)*')
