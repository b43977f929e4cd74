WITH popularity AS (
    -- include: operators/menu_popularity
)
SELECT truck_id,
       (row_number() OVER (
           PARTITION BY truck_id ORDER BY total_quantity_ordered DESC, menu_item_id
       ))::INT AS place,
       menu_item_id, total_quantity_ordered AS qty
FROM popularity
WHERE total_quantity_ordered IS NOT NULL
QUALIFY place <= 3
