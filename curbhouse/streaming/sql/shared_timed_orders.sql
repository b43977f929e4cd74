-- The distinct orders that have a date and a valid time of day.
timed AS (
    SELECT DISTINCT *, order_date + try_cast(order_time AS TIME) AS moment
    FROM truck_orders
    WHERE order_date IS NOT NULL AND order_time SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
)
