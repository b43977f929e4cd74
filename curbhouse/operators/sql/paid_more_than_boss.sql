SELECT restaurant_name AS truck_name, count(*) AS employees_paid_more_than_boss
FROM employees e JOIN trucks USING (truck_id)
WHERE emp_salary > (SELECT emp_salary FROM employees WHERE employee_id = e.boss_id)
GROUP BY ALL
