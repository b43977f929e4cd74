WITH
-- include: sources/shared_deliveries
, keys AS (
    SELECT drop_id, table_name, line_no, list(readable::BIGINT ORDER BY place) AS ids
    FROM cells
    WHERE in_key
    GROUP BY ALL
)
SELECT drop_id, table_name, count(line_no) AS total_rows,
       count(DISTINCT ids) FILTER (len(ids) = 2 OR ids[1] IS NOT NULL) AS distinct_keys,
       total_rows - distinct_keys AS violations, if(violations > 0, 'fail', 'pass') AS status
FROM files LEFT JOIN keys USING (drop_id, table_name)
GROUP BY drop_id, table_name
