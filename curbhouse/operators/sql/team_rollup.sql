WITH RECURSIVE
-- include: operators/shared_superiors
SELECT b.employee_id, count(*) FILTER (m.boss_id = b.employee_id) AS direct_reports,
       count(*) AS team_size, coalesce(sum(m.emp_salary), 0)::BIGINT AS team_payroll,
       count(*) FILTER (m.emp_salary > b.emp_salary) AS paid_more_count
FROM superiors s
JOIN employees m ON m.employee_id = s.employee_id
JOIN employees b ON b.employee_id = s.superior_id
WHERE m.employee_id <> b.employee_id
GROUP BY b.employee_id
