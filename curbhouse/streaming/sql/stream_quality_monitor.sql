SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS total_rows,
       count(*) - count(DISTINCT message_id) AS duplicate_rows,
       count(*) FILTER (order_id IS NULL OR order_date IS NULL OR order_time IS NULL) AS null_rows,
       count(customer_id) - count(known) AS orphan_rows,
       if(duplicate_rows + null_rows + orphan_rows = 0, 'pass', 'fail') AS status
FROM order_feed
LEFT JOIN (SELECT DISTINCT customer_id, true AS known FROM truck_customers) USING (customer_id)
GROUP BY received_hour
