WITH
-- include: operators/shared_sales
, items AS (
    SELECT menu_item_id, truck_id, coalesce(sum(amount), 0) AS amount
    FROM menu_items JOIN trucks USING (truck_id) LEFT JOIN priced USING (menu_item_id)
    GROUP BY ALL
), earners AS (
    SELECT menu_item_id, sum(amount) OVER (PARTITION BY truck_id) AS whole,
           sum(amount) OVER (PARTITION BY truck_id ORDER BY amount DESC, menu_item_id) - amount
               AS ahead
    FROM items
    WHERE amount > 0
)
SELECT menu_item_id, truck_id, amount::DOUBLE AS revenue,
       (ahead * 100)::DOUBLE / (whole * 100)::DOUBLE AS share_before,
       CASE WHEN whole IS NULL THEN 'none'
            WHEN ahead < whole * 0.8 THEN 'A'
            WHEN ahead < whole * 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM items LEFT JOIN earners USING (menu_item_id)
