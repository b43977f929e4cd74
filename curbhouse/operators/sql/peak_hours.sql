WITH
-- include: operators/shared_sales
, hours AS (
    SELECT truck_id, isodow(order_date)::INT AS iso_weekday, order_time[1:2]::INT AS peak_hour,
           count(*) AS peak_orders
    FROM headers JOIN accounts USING (customer_id) JOIN trucks USING (truck_id)
    WHERE order_date IS NOT NULL AND order_time SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
    GROUP BY ALL
)
SELECT truck_id, iso_weekday, (sum(peak_orders) OVER weekday)::BIGINT AS weekday_orders,
       peak_hour, peak_orders
FROM hours
WINDOW weekday AS (PARTITION BY truck_id, iso_weekday)
QUALIFY row_number() OVER (weekday ORDER BY peak_orders DESC, peak_hour) = 1
