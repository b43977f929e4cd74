WITH
-- include: plans/shared_loaded_drops
,
-- include: quality/shared_checks
, verdicts AS (
    SELECT scope AS drop_id, count(*) FILTER (violations > 0) AS failed_checks,
           sum(total_rows) FILTER (check_name = 'row_count') AS all_rows
    FROM checks
    GROUP BY ALL
)
SELECT drop_id,
       CASE WHEN failed_checks = 0 THEN 'published'
            WHEN failed_checks > 0 THEN 'checks_failed'
            ELSE 'load_failed' END AS outcome,
       failed_checks, if(failed_checks = 0, all_rows, 0)::BIGINT AS rows_published,
       if(failed_checks = 0, 0, 1) AS exit_code
FROM (SELECT DISTINCT drop_id FROM csv_records) LEFT JOIN verdicts USING (drop_id)
