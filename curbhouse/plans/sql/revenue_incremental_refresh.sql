WITH
-- include: operators/shared_sales
,
-- include: plans/shared_merged_orders
, both_states AS (
    SELECT false AS is_after, truck_id, order_date, order_id, amount FROM sales
    UNION ALL
    SELECT true, accounts.truck_id, order_date, order_id, price::DECIMAL(20, 2) * quantity
    FROM merged_lines
    JOIN merged_orders USING (order_id)
    JOIN accounts USING (customer_id)
    JOIN trucks USING (truck_id)
    JOIN menu_items USING (menu_item_id)
)
SELECT truck_id, date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT order_id) FILTER (NOT is_after) AS orders_before,
       count(DISTINCT order_id) FILTER (is_after) AS orders_after,
       coalesce(sum(amount) FILTER (NOT is_after), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount) FILTER (is_after), 0)::DOUBLE AS revenue_after
FROM both_states
WHERE order_date IS NOT NULL
GROUP BY ALL
