WITH
-- include: operators/shared_sales
, ordered AS (
    SELECT order_date AS calendar_day, count(DISTINCT headers.order_id) AS order_count,
           count(lines.order_id) AS line_count
    FROM headers LEFT JOIN lines ON lines.order_id = headers.order_id
    GROUP BY ALL
), expired AS (SELECT expiration_date AS calendar_day, count(*) AS lot_count FROM lots GROUP BY ALL)
SELECT calendar_day, coalesce(order_count, 0) AS order_count, coalesce(line_count, 0) AS line_count,
       coalesce(lot_count, 0) AS lots_expiring
FROM ordered FULL JOIN expired USING (calendar_day)
WHERE calendar_day BETWEEN '2025-03-10' AND '2025-06-20'
