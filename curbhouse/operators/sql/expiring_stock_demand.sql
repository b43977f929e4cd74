WITH
-- include: operators/shared_sales
, demand AS (
    SELECT menu_item_id,
           coalesce(sum(quantity) FILTER (order_date BETWEEN '2025-11-16' AND '2025-12-15'), 0)
               AS units
    FROM menu_items LEFT JOIN lines USING (menu_item_id) LEFT JOIN headers USING (order_id)
    GROUP BY ALL
)
SELECT item_id, truck_id, menu_item_id, (expiration_date - DATE '2025-12-15')::INT AS days_left,
       units::BIGINT AS recent_units,
       row_number() OVER (PARTITION BY truck_id ORDER BY expiration_date, item_id) AS use_order
FROM lots JOIN trucks USING (truck_id) LEFT JOIN demand USING (menu_item_id)
WHERE expiration_date BETWEEN '2025-12-15' AND '2026-01-14'
