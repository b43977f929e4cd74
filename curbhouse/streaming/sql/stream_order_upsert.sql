SELECT order_id, message_id, order_date, order_time, order_type, points, customer_id,
       voided IS TRUE AS is_voided,
       count(DISTINCT message_id) OVER (PARTITION BY order_id) AS versions
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
