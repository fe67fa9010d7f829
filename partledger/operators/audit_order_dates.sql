SELECT supplier_uuid, status FROM order_facts WHERE order_date IS NULL
