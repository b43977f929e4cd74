WITH
-- include: streaming/shared_timed_orders
, paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS pause
    FROM timed
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY moment) AS visit
    FROM paused
)
SELECT customer_id, min(moment) AS first_order_at, max(moment) AS last_order_at,
       count(*) AS order_count, coalesce(sum(points), 0)::BIGINT AS total_points
FROM numbered
GROUP BY customer_id, visit
