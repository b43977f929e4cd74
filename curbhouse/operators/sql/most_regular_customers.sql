WITH
-- include: operators/shared_regulars
SELECT customer_id, restaurant_name, customer_fn, customer_ln, order_count
FROM regulars
QUALIFY rank() OVER (ORDER BY order_count DESC) = 1
