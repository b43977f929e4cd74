WITH
-- include: quality/shared_table_rows
, scopes AS (SELECT 0 AS scope),
checked AS (SELECT 0 AS scope, * FROM table_rows),
-- include: quality/shared_checks
SELECT * EXCLUDE (scope),
       if(check_name = 'row_count', NULL, violations / nullif(total_rows, 0)) AS violation_rate,
       CASE WHEN check_name = 'not_null' AND total_rows = 0 THEN 'skipped'
            WHEN violations > 0 THEN 'fail'
            ELSE 'pass' END AS status
FROM checks
