-- requires: warehouse_build
SELECT f.user_name AS full_name, s.user_name AS short_name, f.user_id AS full_id, s.user_id AS short_id
FROM user_dim f JOIN user_dim s
  ON len(string_split(f.user_name, '.')) = 2 AND length(string_split(f.user_name, '.')[1]) >= 2
 AND s.user_name = substr(string_split(f.user_name, '.')[1], 2) || '.' || string_split(f.user_name, '.')[2]
