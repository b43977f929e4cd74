WITH
-- include: streaming/shared_timed_orders
SELECT order_date, hour(moment)::INT AS order_hour, order_type, count(*) AS order_count,
       coalesce(sum(points), 0)::BIGINT AS total_points
FROM timed
GROUP BY ALL
