SELECT truck_id, role, count(*) AS headcount, sum(emp_salary)::BIGINT AS payroll,
       median(emp_salary::DOUBLE) AS median_salary, fleet_median_salary
FROM (
    SELECT *, median(emp_salary::DOUBLE) OVER (PARTITION BY role) AS fleet_median_salary
    FROM employees
) JOIN trucks USING (truck_id)
GROUP BY ALL
