-- requires: warehouse_build
SELECT user_id, user_name FROM user_dim
