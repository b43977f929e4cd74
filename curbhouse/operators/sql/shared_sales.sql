-- Repeated rows once; the lines of known items with their amounts; and those lines that can be
-- credited to a known home truck.
accounts AS (SELECT DISTINCT * FROM truck_customers),
headers AS (SELECT DISTINCT * FROM truck_orders),
lines AS (SELECT DISTINCT * FROM order_lines),
lots AS (SELECT DISTINCT * FROM inventory_lots),
priced AS (
    SELECT lines.*, truck_id AS item_truck_id, price::DECIMAL(20, 2) * quantity AS amount
    FROM lines JOIN menu_items USING (menu_item_id)
),
sales AS (
    SELECT truck_id, restaurant_name, food_type, headers.*, amount
    FROM priced
    JOIN headers USING (order_id)
    JOIN accounts USING (customer_id)
    JOIN trucks USING (truck_id)
)
