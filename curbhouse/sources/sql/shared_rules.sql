-- The declared columns of the model tables, and the rows expected from one operator.
rules(table_name, place, column_name, kind, in_key, required, max_length, parent) AS (VALUES
    ('trucks', 1, 'truck_id', 'id', true, false, NULL, NULL),
    ('trucks', 2, 'restaurant_name', 'text', false, true, 40, NULL),
    ('trucks', 3, 'food_type', 'text', false, true, 40, NULL),
    ('trucks', 4, 'owner_id', 'id', false, false, NULL, 'employees'),
    ('employees', 1, 'employee_id', 'id', true, false, NULL, NULL),
    ('employees', 2, 'emp_fn', 'text', false, true, 40, NULL),
    ('employees', 3, 'emp_ln', 'text', false, true, 40, NULL),
    ('employees', 4, 'emp_dob', 'date', false, false, NULL, NULL),
    ('employees', 5, 'emp_start_date', 'date', false, false, NULL, NULL),
    ('employees', 6, 'emp_salary', 'integer', false, false, NULL, NULL),
    ('employees', 7, 'role', 'text', false, false, 40, NULL),
    ('employees', 8, 'truck_id', 'id', false, false, NULL, 'trucks'),
    ('employees', 9, 'boss_id', 'id', false, false, NULL, 'employees'),
    ('truck_customers', 1, 'customer_id', 'id', true, false, NULL, NULL),
    ('truck_customers', 2, 'customer_fn', 'text', false, true, 40, NULL),
    ('truck_customers', 3, 'customer_ln', 'text', false, true, 40, NULL),
    ('truck_customers', 4, 'loyalty_number', 'text', false, false, 20, NULL),
    ('truck_customers', 5, 'truck_id', 'id', false, false, NULL, 'trucks'),
    ('menu_items', 1, 'menu_item_id', 'id', true, false, NULL, NULL),
    ('menu_items', 2, 'menu_item_name', 'text', false, true, 60, NULL),
    ('menu_items', 3, 'price', 'price', false, true, NULL, NULL),
    ('menu_items', 4, 'calories', 'integer', false, false, NULL, NULL),
    ('menu_items', 5, 'truck_id', 'id', false, false, NULL, 'trucks'),
    ('truck_orders', 1, 'order_id', 'id', true, false, NULL, NULL),
    ('truck_orders', 2, 'order_date', 'date', false, true, NULL, NULL),
    ('truck_orders', 3, 'order_time', 'time', false, true, NULL, NULL),
    ('truck_orders', 4, 'order_type', 'text', false, false, 40, NULL),
    ('truck_orders', 5, 'points', 'integer', false, false, NULL, NULL),
    ('truck_orders', 6, 'customer_id', 'id', false, false, NULL, 'truck_customers'),
    ('order_lines', 1, 'order_id', 'id', true, true, NULL, 'truck_orders'),
    ('order_lines', 2, 'menu_item_id', 'id', true, true, NULL, 'menu_items'),
    ('order_lines', 3, 'quantity', 'integer', false, true, NULL, NULL),
    ('inventory_lots', 1, 'item_id', 'id', true, false, NULL, NULL),
    ('inventory_lots', 2, 'item_name', 'text', false, true, 60, NULL),
    ('inventory_lots', 3, 'date_purchased', 'date', false, false, NULL, NULL),
    ('inventory_lots', 4, 'expiration_date', 'date', false, false, NULL, NULL),
    ('inventory_lots', 5, 'truck_id', 'id', false, false, NULL, 'trucks'),
    ('inventory_lots', 6, 'menu_item_id', 'id', false, false, NULL, 'menu_items')
),
row_ranges(table_name, fewest, most) AS (VALUES
    ('trucks', 4, 4), ('employees', 90, 110), ('truck_customers', 55, 65), ('menu_items', 25, 40),
    ('truck_orders', 90, 110), ('order_lines', 90, 400), ('inventory_lots', 85, 105)
)
