-- The distinct known items of each order.
baskets AS (
    SELECT DISTINCT order_id, menu_item_id AS item
    FROM order_lines JOIN menu_items USING (menu_item_id)
    WHERE order_id IS NOT NULL
)
