WITH
-- include: operators/shared_sales
SELECT truck_id, restaurant_name,
       (SELECT count(*) FROM employees WHERE truck_id = t.truck_id) AS staff_count,
       (SELECT coalesce(sum(emp_salary), 0)::BIGINT FROM employees WHERE truck_id = t.truck_id)
           AS payroll,
       (SELECT count(*) FROM accounts WHERE truck_id = t.truck_id) AS customer_count,
       (SELECT count(*) FROM accounts WHERE truck_id = t.truck_id AND loyalty_number IS NULL)
           AS not_enrolled,
       (SELECT count(*) FROM menu_items WHERE truck_id = t.truck_id) AS menu_item_count,
       (SELECT count(DISTINCT order_id) FROM sales WHERE truck_id = t.truck_id) AS order_count,
       (SELECT coalesce(sum(amount), 0)::DOUBLE FROM sales WHERE truck_id = t.truck_id)
           AS total_revenue,
       (SELECT count(*) FROM lots WHERE truck_id = t.truck_id
        AND expiration_date BETWEEN '2025-12-15' AND '2026-01-14') AS expiring_item_count
FROM trucks t
