WITH
-- include: quality/shared_links
, keys AS (
    SELECT table_name, column_name,
           if(table_name = 'order_lines', texts[1] || ',' || texts[2], texts[1]) AS key_value
    FROM table_rows
    JOIN (
        SELECT table_name, string_agg(column_name, ',' ORDER BY place) AS column_name
        FROM rules WHERE in_key GROUP BY ALL
    ) USING (table_name)
)
SELECT if(key_value IS NULL, 'null_key', 'duplicate_key') AS violation, *, count(*) AS row_count
FROM keys
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'unknown_parent', table_name, column_name, id, count(*) FROM links WHERE orphaned GROUP BY ALL
