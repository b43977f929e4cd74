-- Every employee with everyone whom their chain of bosses reaches, themselves included on a loop.
superiors AS (
    SELECT e.employee_id, b.employee_id AS superior_id
    FROM employees e JOIN employees b ON b.employee_id = e.boss_id
    UNION
    SELECT s.employee_id, b.employee_id
    FROM superiors s
    JOIN employees e ON e.employee_id = s.superior_id
    JOIN employees b ON b.employee_id = e.boss_id
)
