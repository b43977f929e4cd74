WITH
-- include: plans/shared_loaded_drops
SELECT t.scope AS drop_id, t.texts[1]::BIGINT AS truck_id, t.texts[2] AS restaurant_name,
       count(DISTINCT o.texts[1]) AS order_count,
       sum(m.texts[3]::DECIMAL(20, 2) * l.texts[3]::INT)::DOUBLE AS total_revenue
FROM checked t
JOIN checked c ON c.scope = t.scope AND c.table_name = 'truck_customers' AND c.texts[5] = t.texts[1]
JOIN checked o ON o.scope = t.scope AND o.table_name = 'truck_orders' AND o.texts[6] = c.texts[1]
JOIN checked l ON l.scope = t.scope AND l.table_name = 'order_lines' AND l.texts[1] = o.texts[1]
JOIN checked m ON m.scope = t.scope AND m.table_name = 'menu_items' AND m.texts[1] = l.texts[2]
WHERE t.table_name = 'trucks'
GROUP BY ALL
