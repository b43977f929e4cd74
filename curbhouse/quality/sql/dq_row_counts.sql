WITH
-- include: sources/shared_deliveries
SELECT drop_id, table_name, count(line_no) AS total_rows,
       if(total_rows BETWEEN fewest AND most, 'pass', 'fail') AS status,
       CASE WHEN total_rows = 0 THEN 'empty'
            WHEN total_rows < fewest THEN 'too_few'
            WHEN total_rows > most THEN 'too_many' END AS reason
FROM files LEFT JOIN data_records USING (drop_id, table_name)
GROUP BY drop_id, table_name, fewest, most
