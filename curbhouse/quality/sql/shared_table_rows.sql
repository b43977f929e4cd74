-- include: sources/shared_rules
-- Every row of the model tables as a list of texts, in declared column order.
, table_rows(table_name, texts) AS (
    SELECT 'trucks', [UNPACK(COLUMNS(*)::VARCHAR)] FROM trucks
    UNION ALL SELECT 'employees', [UNPACK(COLUMNS(*)::VARCHAR)] FROM employees
    UNION ALL SELECT 'truck_customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM truck_customers
    UNION ALL SELECT 'menu_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM menu_items
    UNION ALL SELECT 'truck_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM truck_orders
    UNION ALL SELECT 'order_lines', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_lines
    UNION ALL SELECT 'inventory_lots', [UNPACK(COLUMNS(*)::VARCHAR)] FROM inventory_lots
)
