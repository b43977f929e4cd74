SELECT DISTINCT customer_id, printf('LP%05d', customer_id) AS new_number,
       EXISTS (
           SELECT 1 FROM truck_customers WHERE loyalty_number = printf('LP%05d', c.customer_id)
       ) AS already_held
FROM truck_customers c
WHERE loyalty_number IS NULL
