WITH
-- include: operators/shared_sales
SELECT truck_id, restaurant_name, count(DISTINCT order_id) AS order_count,
       sum(amount)::DOUBLE AS total_revenue
FROM sales
GROUP BY ALL
