WITH
-- include: operators/shared_sales
SELECT order_id, customer_id, order_date, row_number() OVER account AS entry_no,
       coalesce(points, 0) AS points, (sum(coalesce(points, 0)) OVER account)::BIGINT AS balance,
       (order_date - lag(order_date) OVER account)::INT AS days_since_previous
FROM headers JOIN accounts USING (customer_id)
WHERE order_date IS NOT NULL
WINDOW account AS (PARTITION BY customer_id ORDER BY order_date, order_id)
