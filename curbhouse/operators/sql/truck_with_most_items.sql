SELECT truck_id, restaurant_name, count(menu_item_id) AS menu_item_count
FROM trucks LEFT JOIN menu_items USING (truck_id)
GROUP BY truck_id, restaurant_name
QUALIFY rank() OVER (ORDER BY count(menu_item_id) DESC) = 1
