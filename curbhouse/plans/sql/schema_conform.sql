WITH
-- include: sources/shared_deliveries
SELECT drop_id, table_name, line_no, '*' AS column_name, 'malformed' AS reason
FROM data_records
WHERE fields IS NULL
UNION ALL
SELECT drop_id, table_name, line_no, column_name,
       CASE WHEN written IS NULL THEN if(in_key OR required, 'missing', NULL)
            WHEN readable IS NULL THEN 'bad_' || if(kind = 'id', 'integer', kind)
            WHEN length(written) > max_length THEN 'too_long' END AS reason
FROM cells
WHERE reason IS NOT NULL
