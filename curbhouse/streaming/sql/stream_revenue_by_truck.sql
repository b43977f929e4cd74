WITH current_orders AS (
    -- include: streaming/stream_order_upsert
)
SELECT trucks.truck_id, restaurant_name, count(DISTINCT order_id) AS order_count,
       coalesce(sum(price::DECIMAL(20, 2) * quantity), 0)::DOUBLE AS total_revenue
FROM current_orders
JOIN (SELECT DISTINCT * FROM truck_customers) USING (customer_id)
JOIN trucks USING (truck_id)
JOIN (SELECT DISTINCT * FROM order_feed_lines) USING (message_id)
JOIN menu_items USING (menu_item_id)
WHERE NOT is_voided
GROUP BY ALL
