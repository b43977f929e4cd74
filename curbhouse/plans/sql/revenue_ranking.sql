SELECT restaurant_name AS truck, order_count, total_revenue
FROM (
    -- include: operators/revenue_by_truck
)
