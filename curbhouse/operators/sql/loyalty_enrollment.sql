SELECT restaurant_name AS truck, count(*) - count(loyalty_number) AS not_enrolled,
       count(*) AS total_customers,
       round_even(not_enrolled / total_customers * 100 * 10, 0) / 10 AS pct_not_enrolled
FROM (SELECT DISTINCT * FROM truck_customers) JOIN trucks USING (truck_id)
GROUP BY restaurant_name
