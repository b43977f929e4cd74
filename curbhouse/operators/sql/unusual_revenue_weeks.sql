WITH
-- include: operators/shared_sales
, weeks AS (
    SELECT truck_id, date_trunc('week', order_date)::DATE AS week_start,
           (coalesce(sum(amount), 0) * 100)::DOUBLE AS cents
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), middles AS (
    SELECT truck_id, median(cents) AS middle FROM weeks GROUP BY ALL HAVING count(*) >= 8
), spreads AS (
    SELECT truck_id, middle, median(abs(cents - middle)) AS spread
    FROM weeks JOIN middles USING (truck_id)
    GROUP BY ALL
)
SELECT truck_id, week_start, cents / 100 AS revenue, middle / 100 AS median_revenue,
       spread / 100 AS median_deviation
FROM weeks JOIN spreads USING (truck_id)
WHERE spread > 0 AND abs(cents - middle) > 5 * spread
