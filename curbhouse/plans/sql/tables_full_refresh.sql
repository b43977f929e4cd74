WITH
-- include: quality/shared_table_rows
, stored AS (SELECT table_name, texts, count(*) AS copies FROM table_rows GROUP BY ALL)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS source_rows, count(texts) AS row_count,
       coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_values
FROM row_ranges LEFT JOIN stored USING (table_name)
GROUP BY ALL
