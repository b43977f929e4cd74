WITH
-- include: operators/shared_sales
, activity AS (
    SELECT customer_id, loyalty_number IS NOT NULL AS enrolled,
           count(DISTINCT order_id) AS order_count,
           (DATE '2025-12-15' - max(order_date))::INT AS days_since_order,
           coalesce(sum(amount), 0)::DOUBLE AS spend
    FROM accounts
    LEFT JOIN (SELECT * FROM headers WHERE order_date <= '2025-12-15') USING (customer_id)
    LEFT JOIN priced USING (order_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY spend DESC) AS spend_rank FROM activity
