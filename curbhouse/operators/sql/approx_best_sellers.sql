SELECT menu_item_id, count(*) AS lines_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM (SELECT DISTINCT * FROM order_lines WHERE menu_item_id IS NOT NULL)
GROUP BY menu_item_id
QUALIFY lines_estimate * 1000 >= total_lines
