-- requires: warehouse_build
SELECT * FROM legacy_view
