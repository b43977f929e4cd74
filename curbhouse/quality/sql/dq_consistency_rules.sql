WITH
-- include: operators/shared_sales
, owners AS (
    -- include: operators/assign_owners
),
counts(check_name, table_name, column_name, total_rows, violations) AS (
    SELECT 'owner_as_on_staff', 'trucks', 'owner_id', count(*),
           count(*) FILTER (trucks.owner_id IS DISTINCT FROM owners.owner_id)
    FROM trucks JOIN owners USING (truck_id)
    WHERE trucks.owner_id IS NOT NULL
    UNION ALL
    SELECT 'boss_on_same_truck', 'employees', 'boss_id', count(*),
           count(*) FILTER (staff.truck_id <> boss.truck_id)
    FROM employees staff JOIN employees boss ON staff.boss_id = boss.employee_id
    UNION ALL
    SELECT 'kept_where_sold', 'inventory_lots', 'truck_id', count(*),
           count(*) FILTER (lots.truck_id <> menu_items.truck_id)
    FROM lots JOIN menu_items USING (menu_item_id)
    UNION ALL
    SELECT 'has_lines', 'truck_orders', 'order_id', count(*),
           count(*) FILTER (NOT EXISTS (FROM lines WHERE lines.order_id = headers.order_id))
    FROM headers
)
SELECT *, violations / nullif(total_rows, 0) AS violation_rate,
       if(violations > 0, 'fail', 'pass') AS status
FROM counts
