-- requires: warehouse_build
SELECT component_id, component_name, system_name FROM comp_dim
