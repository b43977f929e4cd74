WITH
-- include: operators/shared_baskets
, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS support FROM baskets)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders,
       a.support AS orders_a, b.support AS orders_b, count(*) / a.support AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.support * b.support) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.support, b.support
HAVING count(*) >= 5
