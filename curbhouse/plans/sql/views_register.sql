SELECT 'vw_top_menu_items_by_truck' AS view_name,
       'truck_id,restaurant_name,menu_item_id,menu_item_name,total_quantity_ordered'
           AS column_names,
       0::BIGINT AS rows_before, count(*) AS rows_after,
       coalesce(sum(total_quantity_ordered), 0)::DOUBLE AS measure_total
FROM (
    -- include: operators/menu_popularity
)
UNION ALL
SELECT 'vw_inventory_expiring_30d', 'truck_id,restaurant_name,expiring_item_count',
       0, count(*), coalesce(sum(expiring_item_count), 0)
FROM (
    -- include: operators/inventory_expiring_30d
)
UNION ALL
SELECT 'vw_revenue_by_truck', 'truck_id,restaurant_name,order_count,total_revenue',
       0, count(*), coalesce(sum(total_revenue::DECIMAL(28, 2)), 0)
FROM (
    -- include: operators/revenue_by_truck
)
UNION ALL
SELECT 'vw_employees_paid_more_than_boss', 'truck_name,employees_paid_more_than_boss',
       0, count(*), coalesce(sum(employees_paid_more_than_boss), 0)
FROM (
    -- include: operators/paid_more_than_boss
)
