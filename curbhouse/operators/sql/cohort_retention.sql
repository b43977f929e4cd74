WITH placed AS (
    SELECT customer_id, loyalty_number IS NOT NULL AS enrolled, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM truck_orders JOIN truck_customers USING (customer_id)
    WHERE order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, enrolled, count(DISTINCT customer_id) AS cohort_size
    FROM placed
    GROUP BY ALL
), active AS (
    SELECT cohort_month, enrolled,
           date_diff('month', cohort_month, order_date)::INT AS months_later,
           count(DISTINCT customer_id) AS active_customers
    FROM placed
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month, enrolled)
