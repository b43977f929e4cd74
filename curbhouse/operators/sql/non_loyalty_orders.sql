SELECT DISTINCT order_id, customer_fn, customer_ln
FROM truck_orders LEFT JOIN truck_customers USING (customer_id)
WHERE loyalty_number IS NULL
