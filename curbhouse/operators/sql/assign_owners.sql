SELECT truck_id, restaurant_name, food_type,
       (SELECT max(employee_id) FROM employees
        WHERE truck_id = t.truck_id AND boss_id IS NULL AND role = 'Owner') AS owner_id
FROM trucks t
