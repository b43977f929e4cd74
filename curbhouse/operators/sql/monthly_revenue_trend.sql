WITH
-- include: operators/shared_sales
, months AS (
    SELECT truck_id, date_trunc('month', order_date)::DATE AS order_month,
           count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS revenue
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.truck_id, m.order_month, m.order_count, m.revenue::DOUBLE AS revenue,
       a.revenue::DOUBLE AS prior_month_revenue, b.revenue::DOUBLE AS prior_year_revenue,
       (sum(m.revenue) OVER (PARTITION BY m.truck_id ORDER BY m.order_month))::DOUBLE
           AS running_revenue
FROM months m
LEFT JOIN months a ON a.truck_id = m.truck_id AND a.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.truck_id = m.truck_id AND b.order_month = m.order_month - INTERVAL 1 YEAR
