WITH earlier(table_name, entity_id, truck_id, label, amount, content) AS (
    SELECT 'trucks', truck_id, truck_id, restaurant_name, NULL::DOUBLE, to_json(t) FROM trucks t
    UNION SELECT 'employees', employee_id, truck_id, emp_ln, emp_salary, to_json(t) FROM employees t
    UNION SELECT 'truck_customers', customer_id, truck_id, customer_ln, NULL, to_json(t)
    FROM truck_customers t
    UNION SELECT 'menu_items', menu_item_id, truck_id, menu_item_name, price, to_json(t)
    FROM menu_items t
), later(table_name, entity_id, truck_id, label, amount, content) AS (
    SELECT 'trucks', truck_id, truck_id, restaurant_name, NULL::DOUBLE, to_json(t)
    FROM next_trucks t
    UNION SELECT 'employees', employee_id, truck_id, emp_ln, emp_salary, to_json(t)
    FROM next_employees t
    UNION SELECT 'truck_customers', customer_id, truck_id, customer_ln, NULL, to_json(t)
    FROM next_truck_customers t
    UNION SELECT 'menu_items', menu_item_id, truck_id, menu_item_name, price, to_json(t)
    FROM next_menu_items t
)
SELECT table_name, entity_id, DATE '2025-12-31' AS valid_from,
       CASE WHEN e.content IS DISTINCT FROM l.content THEN DATE '2026-01-15' END AS valid_to,
       CASE WHEN l.content IS NULL THEN 'removed' WHEN e.content <> l.content THEN 'changed' END
           AS end_reason,
       e.truck_id, e.label, e.amount
FROM earlier e LEFT JOIN later l USING (table_name, entity_id)
UNION ALL
SELECT table_name, entity_id, DATE '2026-01-15', NULL, NULL, truck_id, label, amount
FROM later ANTI JOIN earlier USING (table_name, content)
