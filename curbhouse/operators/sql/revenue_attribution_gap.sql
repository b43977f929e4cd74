WITH
-- include: operators/shared_sales
, credited AS (
    SELECT amount, item_truck_id, truck_id AS home_truck_id
    FROM priced LEFT JOIN headers USING (order_id) LEFT JOIN accounts USING (customer_id)
), totals AS (
    SELECT truck_id,
           (SELECT coalesce(sum(amount), 0) FROM credited WHERE home_truck_id = truck_id) AS home,
           (SELECT coalesce(sum(amount), 0) FROM credited WHERE item_truck_id = truck_id) AS menu,
           (SELECT coalesce(sum(amount), 0) FROM credited
            WHERE home_truck_id = truck_id AND item_truck_id = truck_id) AS shared
    FROM trucks
)
SELECT truck_id, home::DOUBLE AS home_revenue, menu::DOUBLE AS menu_revenue,
       shared::DOUBLE AS shared_revenue, (home - menu)::DOUBLE AS revenue_gap
FROM totals
