WITH
-- include: operators/shared_sales
SELECT grouping(food_type, order_type, order_year)::INT AS subtotal_level,
       food_type, order_type, order_year, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales)
GROUP BY CUBE (food_type, order_type, order_year)
HAVING count(*) > 0
