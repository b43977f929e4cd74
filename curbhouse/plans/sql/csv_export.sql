WITH
-- include: quality/shared_table_rows
SELECT table_name, column_name, place AS column_position, count(texts) AS row_count,
       count(texts) - count(nullif(texts[place], '')) AS empty_fields,
       coalesce(sum(length(texts[place])), 0)::BIGINT AS total_chars
FROM rules LEFT JOIN table_rows USING (table_name)
GROUP BY ALL
