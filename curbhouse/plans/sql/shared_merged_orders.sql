-- Each order's newest message, and the orders and lines once those messages are applied.
winners AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
),
merged_orders AS (
    SELECT DISTINCT *, 'kept' AS origin FROM truck_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT order_id, order_date, order_time, order_type, points, customer_id,
           if(order_id IN (SELECT order_id FROM truck_orders), 'updated', 'inserted')
    FROM winners
    WHERE voided IS NOT TRUE
),
merged_lines AS (
    SELECT * FROM order_lines ANTI JOIN winners USING (order_id)
    UNION
    SELECT order_id, menu_item_id, quantity
    FROM order_feed_lines JOIN winners USING (message_id)
    WHERE voided IS NOT TRUE
)
