WITH
-- include: sources/shared_deliveries
, compared AS (
    SELECT drop_id, table_name, count(found_at) AS present, bool_and(found_at = place) AS in_order,
           string_agg(column_name, ',' ORDER BY place) FILTER (found_at IS NULL) AS missing_columns
    FROM bindings
    GROUP BY ALL
), delivered AS (SELECT DISTINCT drop_id, table_name, true AS has_file FROM csv_records)
SELECT drop_id, table_name,
       CASE WHEN has_file IS NULL THEN 'no_file'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN len(header) > present THEN 'extra_columns'
            WHEN in_order THEN 'as_declared'
            ELSE 'reordered' END AS status,
       missing_columns, coalesce(len(header) - present, 0)::INT AS extra_count
FROM compared
LEFT JOIN delivered USING (drop_id, table_name)
LEFT JOIN file_headers USING (drop_id, table_name)
