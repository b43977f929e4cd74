WITH
-- include: quality/shared_table_rows
, counts(check_name, table_name, column_name, total_rows, violations) AS (
    SELECT 'max_length', table_name, column_name, count(texts),
           count(*) FILTER (length(texts[place]) > max_length)
    FROM rules LEFT JOIN table_rows USING (table_name)
    WHERE max_length IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'time_of_day', 'truck_orders', 'order_time', count(*),
           count(*) FILTER (NOT regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
    FROM truck_orders
    UNION ALL
    SELECT 'positive', 'employees', 'emp_salary', count(*), count(*) FILTER (emp_salary <= 0)
    FROM employees
    UNION ALL
    SELECT 'positive', 'menu_items', 'price', count(*), count(*) FILTER (price <= 0)
    FROM menu_items
    UNION ALL
    SELECT 'not_zero', 'order_lines', 'quantity', count(*), count(*) FILTER (quantity = 0)
    FROM order_lines
    UNION ALL
    SELECT 'hired_after_birth', 'employees', 'emp_start_date', count(*),
           count(*) FILTER (emp_start_date <= emp_dob)
    FROM employees
    UNION ALL
    SELECT 'not_own_boss', 'employees', 'boss_id', count(*), count(*) FILTER (boss_id = employee_id)
    FROM employees
    UNION ALL
    SELECT 'fresh_when_bought', 'inventory_lots', 'expiration_date', count(*),
           count(*) FILTER (expiration_date < date_purchased)
    FROM inventory_lots
    UNION ALL
    SELECT 'issued_to_holder', 'truck_customers', 'loyalty_number', count(*),
           count(*) FILTER (loyalty_number <> printf('LP%05d', customer_id))
    FROM truck_customers
)
SELECT *, violations / nullif(total_rows, 0) AS violation_rate,
       if(violations > 0, 'fail', 'pass') AS status
FROM counts
