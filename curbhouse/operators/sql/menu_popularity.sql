WITH quantities AS (
    SELECT menu_item_id, sum(quantity)::BIGINT AS total_quantity_ordered
    FROM (SELECT DISTINCT * FROM order_lines)
    GROUP BY ALL
)
SELECT truck_id, restaurant_name, menu_item_id, menu_item_name, total_quantity_ordered
FROM quantities JOIN menu_items USING (menu_item_id) JOIN trucks USING (truck_id)
