WITH days AS (SELECT DATE '2025-01-01' + n::INT AS stock_day FROM range(365) numbers(n))
SELECT truck_id, stock_day, count(*) AS lots_on_hand,
       count(*) FILTER (expiration_date - stock_day <= 30) AS lots_expiring_30d
FROM (SELECT DISTINCT * FROM inventory_lots)
JOIN trucks USING (truck_id)
JOIN days ON stock_day BETWEEN date_purchased AND expiration_date
GROUP BY ALL
