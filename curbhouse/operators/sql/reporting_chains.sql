WITH RECURSIVE
-- include: operators/shared_superiors
, ended AS (
    SELECT employee_id, if(boss_id IS NULL, 'rooted', 'broken') AS ending,
           employee_id AS top_employee_id, 0 AS levels_below_top
    FROM employees ANTI JOIN superiors USING (employee_id)
    UNION ALL
    SELECT e.employee_id, ending, top_employee_id, levels_below_top + 1
    FROM ended JOIN employees e ON e.boss_id = ended.employee_id
), looped AS (SELECT employee_id, 'in_loop' AS place FROM superiors WHERE superior_id = employee_id)
SELECT employee_id, coalesce(ending, place, 'below_loop') AS chain_status,
       top_employee_id, levels_below_top
FROM employees LEFT JOIN ended USING (employee_id) LEFT JOIN looped USING (employee_id)
