SELECT DISTINCT customer_fn, customer_ln, order_id, order_date, points
FROM truck_orders JOIN truck_customers USING (customer_id)
WHERE points = (SELECT max(points) FROM truck_orders)
