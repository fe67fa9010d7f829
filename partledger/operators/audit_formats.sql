-- requires: warehouse_build
SELECT DISTINCT 'users' AS table_name, user_name AS name FROM user_dim
WHERE user_name IS NOT NULL AND NOT regexp_full_match(user_name, '\p{Ll}+(?:[''-]\p{Ll}+)*\.\p{Ll}+(?:[''-]\p{Ll}+)*')
UNION ALL
SELECT DISTINCT 'components', component_name FROM comp_dim
WHERE component_name IS NOT NULL AND NOT regexp_full_match(component_name, '[a-z0-9]+(?:_[a-z0-9]+)*')
