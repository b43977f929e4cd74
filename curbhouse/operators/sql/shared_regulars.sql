-- Orders since the start of 2023 of each known customer with a known home truck.
regulars AS (
    SELECT truck_id, restaurant_name, customer_id, customer_fn, customer_ln,
           count(DISTINCT order_id) AS order_count
    FROM truck_orders JOIN truck_customers USING (customer_id) JOIN trucks USING (truck_id)
    WHERE order_date BETWEEN '2023-01-01' AND '2025-12-15'
    GROUP BY ALL
)
