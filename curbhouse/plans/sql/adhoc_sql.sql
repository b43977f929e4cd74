WITH revenue AS (
    -- include: operators/revenue_by_truck
)
SELECT truck_id, restaurant_name, order_type, count(*) AS type_orders,
       sum(points)::BIGINT AS type_points, total_revenue
FROM revenue
JOIN (SELECT DISTINCT * FROM truck_customers) USING (truck_id)
JOIN (SELECT DISTINCT * FROM truck_orders) USING (customer_id)
GROUP BY ALL
