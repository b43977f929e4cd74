WITH RECURSIVE
-- include: operators/shared_baskets
, threshold AS (SELECT greatest(20, ceil(count(DISTINCT order_id) / 100000)) AS n FROM baskets),
held AS (
    SELECT order_id, item, item::VARCHAR AS item_ids, 1 AS set_size FROM baskets
    UNION ALL
    SELECT order_id, b.item, item_ids || ',' || b.item, set_size + 1
    FROM held JOIN baskets b USING (order_id)
    WHERE b.item > held.item
    QUALIFY count(*) OVER (PARTITION BY item_ids, b.item) >= (SELECT n FROM threshold)
)
SELECT item_ids, set_size, count(*) AS order_count FROM held WHERE set_size > 1 GROUP BY ALL
