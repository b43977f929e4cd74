WITH popularity AS (
    -- include: operators/menu_popularity
)
SELECT restaurant_name AS truck,
       (row_number() OVER (
           PARTITION BY restaurant_name ORDER BY total_quantity_ordered DESC NULLS LAST, menu_item_id
       ))::INT AS place,
       menu_item_id, menu_item_name AS item, total_quantity_ordered AS qty
FROM popularity
WHERE restaurant_name IS NOT NULL
QUALIFY place <= 3
