SELECT employee_id, emp_fn AS first_name, emp_ln AS last_name
FROM employees JOIN trucks USING (truck_id)
WHERE boss_id IS NULL
  AND translate(restaurant_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      = 'varnok''s night hatch'
