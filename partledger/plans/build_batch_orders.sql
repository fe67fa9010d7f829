-- requires: warehouse_build
SELECT * FROM fact_rows WHERE NOT comp_priority
