WITH
-- include: sources/shared_deliveries
SELECT drop_id, line_no, readable[1]::BIGINT AS order_id, readable[2]::BIGINT AS menu_item_id,
       readable[3]::INT AS quantity,
       CASE WHEN found_at[3] IS NULL THEN 'default'
            WHEN readable[3] IS NOT NULL THEN 'given'
            WHEN written[3] IS NULL THEN 'missing'
            ELSE 'unreadable' END AS quantity_source
FROM loadable_rows
WHERE table_name = 'order_lines'
