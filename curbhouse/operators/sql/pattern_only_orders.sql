SELECT order_id, order_date, customer_id
FROM truck_orders
JOIN order_lines USING (order_id)
LEFT JOIN menu_items USING (menu_item_id)
LEFT JOIN trucks USING (truck_id)
GROUP BY ALL
HAVING count(*) = count(*) FILTER (
    lower(restaurant_name) = 'ms. ombrel''s dough van'
    AND regexp_matches(lower(menu_item_name), 'donut|doughnut')
)
