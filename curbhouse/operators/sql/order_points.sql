WITH
-- include: operators/shared_sales
, totals AS (SELECT order_id, coalesce(sum(amount), 0) AS amount FROM priced GROUP BY ALL)
SELECT order_id, amount::DOUBLE AS order_total, trunc(amount * 10)::BIGINT AS points,
       headers.points - trunc(amount * 10)::BIGINT AS points_gap
FROM totals JOIN headers USING (order_id)
