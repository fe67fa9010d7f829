-- requires: warehouse_build
SELECT * FROM fact_rows WHERE comp_priority
