WITH
-- include: operators/shared_sales
SELECT coalesce(h.order_id, l.order_id) AS order_id,
       CASE WHEN h.order_id IS NULL THEN 'no_header'
            WHEN l.order_id IS NULL THEN 'no_lines'
            ELSE 'matched' END AS match_status,
       order_date, customer_id, count(l.order_id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM headers h FULL JOIN lines l ON l.order_id = h.order_id
WHERE coalesce(h.order_id, l.order_id) IS NOT NULL
GROUP BY ALL
