WITH
-- include: operators/shared_sales
, audited AS (
    SELECT lines.*, order_date, bool_or(order_date <= expiration_date) AS covered
    FROM lines
    JOIN headers USING (order_id)
    JOIN menu_items USING (menu_item_id)
    JOIN lots USING (menu_item_id)
    WHERE date_purchased <= expiration_date AND date_purchased <= order_date
    GROUP BY ALL
)
SELECT menu_item_id, count(*) AS audited_lines, count(*) FILTER (NOT covered) AS uncovered_lines,
       count(DISTINCT order_date) FILTER (NOT covered) AS uncovered_days,
       max(order_date) FILTER (NOT covered) AS last_uncovered_day
FROM audited
GROUP BY ALL
