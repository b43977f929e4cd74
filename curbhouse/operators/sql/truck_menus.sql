SELECT truck_id, restaurant_name, count(menu_item_id) AS menu_item_count,
       string_agg(menu_item_id::VARCHAR, ',' ORDER BY menu_item_id) AS menu_item_ids,
       min(price)::DOUBLE AS lowest_price, max(price)::DOUBLE AS highest_price
FROM trucks LEFT JOIN menu_items USING (truck_id)
GROUP BY ALL
