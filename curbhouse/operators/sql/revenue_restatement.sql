WITH moves AS (FROM range(4) AS moves(move)),
lines AS (
    SELECT * FROM moves, order_lines WHERE move < 1
    UNION SELECT * FROM moves, next_order_lines WHERE move >= 1
), items AS (
    SELECT move, menu_item_id, price FROM moves, menu_items WHERE move < 2
    UNION SELECT move, menu_item_id, price FROM moves, next_menu_items WHERE move >= 2
), homes AS (
    SELECT move, customer_id, truck_id FROM moves, truck_customers JOIN trucks USING (truck_id)
    WHERE move < 3
    UNION SELECT 3, customer_id, truck_id FROM next_truck_customers JOIN next_trucks USING (truck_id)
), sales AS (
    SELECT move, truck_id, price * quantity::DECIMAL(18, 0) AS amount
    FROM lines JOIN items USING (move, menu_item_id)
    JOIN (SELECT DISTINCT order_id, customer_id FROM truck_orders) USING (order_id)
    JOIN homes USING (move, customer_id)
), states AS (
    SELECT truck_id,
           coalesce(sum(amount) FILTER (move = 0), 0) AS original,
           coalesce(sum(amount) FILTER (move = 1), 0) AS relined,
           coalesce(sum(amount) FILTER (move = 2), 0) AS repriced,
           coalesce(sum(amount) FILTER (move = 3), 0) AS rehomed
    FROM (SELECT truck_id FROM trucks UNION SELECT truck_id FROM next_trucks)
    LEFT JOIN sales USING (truck_id)
    GROUP BY ALL
)
SELECT truck_id, original::DOUBLE AS revenue_before, (relined - original)::DOUBLE AS line_effect,
       (repriced - relined)::DOUBLE AS menu_effect, (rehomed - repriced)::DOUBLE AS home_effect,
       rehomed::DOUBLE AS revenue_after
FROM states
