SELECT truck_id, restaurant_name, count(DISTINCT item_id) AS expiring_item_count
FROM inventory_lots JOIN trucks USING (truck_id)
WHERE expiration_date BETWEEN '2025-12-15' AND '2026-01-14'
GROUP BY ALL
