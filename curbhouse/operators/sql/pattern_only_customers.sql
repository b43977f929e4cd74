SELECT customer_id, customer_fn AS first_name, customer_ln AS last_name
FROM trucks
JOIN menu_items USING (truck_id)
JOIN order_lines USING (menu_item_id)
JOIN truck_orders USING (order_id)
JOIN truck_customers USING (customer_id)
WHERE lower(restaurant_name) = 'ms. ombrel''s dough van'
GROUP BY ALL
HAVING bool_and(regexp_matches(lower(coalesce(menu_item_name, '')), 'donut|doughnut'))
