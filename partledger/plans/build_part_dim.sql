-- requires: warehouse_build
SELECT part_id, manufacturer_id, part_no FROM part_dim
