WITH
-- include: plans/shared_merged_orders
SELECT o.*, count(l.order_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM merged_orders o LEFT JOIN merged_lines l ON l.order_id = o.order_id
GROUP BY ALL
