-- The only thing that a trip through CSV may change is that empty text becomes null.
WITH
-- include: quality/shared_table_rows
SELECT table_name, texts[1] AS key_value, 'changed' AS change,
       string_agg(column_name, ',' ORDER BY place) AS changed_columns
FROM (SELECT DISTINCT * FROM table_rows) JOIN rules USING (table_name)
WHERE texts[place] = ''
GROUP BY ALL
