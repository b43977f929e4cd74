SELECT menu_item_id, menu_item_name, truck_id
FROM menu_items m
WHERE NOT EXISTS (
    SELECT 1
    FROM order_lines JOIN truck_orders USING (order_id)
    WHERE menu_item_id = m.menu_item_id AND strftime(order_date, '%Y-%m') = '2025-12'
)
