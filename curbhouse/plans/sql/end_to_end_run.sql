WITH
-- include: quality/shared_table_rows
, scopes AS (SELECT 0 AS scope),
checked AS (
    SELECT DISTINCT 0 AS scope, table_name, [nullif(cell, '') FOR cell IN texts] AS texts
    FROM table_rows
),
-- include: quality/shared_checks
, amounts(stage, object_name, amount) AS (
    SELECT 'export', table_name, count(texts)
    FROM row_ranges LEFT JOIN table_rows USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'load', table_name, total_rows FROM sizes
    UNION ALL
    SELECT 'transform', view_name, rows_after
    FROM (
        -- include: plans/views_register
    )
    WHERE view_name <> 'vw_employees_paid_more_than_boss'
    UNION ALL
    SELECT 'transform', 'vw_employees_paid_more_than_boss', count(DISTINCT coalesce(truck_name, ''))
    FROM (
        -- include: operators/paid_more_than_boss
    )
    UNION ALL
    SELECT 'check', table_name,
           count(*) FILTER (if(check_name = 'row_count', total_rows = 0, violations > 0))
    FROM checks
    GROUP BY ALL
)
SELECT *, if(stage = 'check' AND amount > 0, 'fail', 'ok') AS status,
       bool_and(stage <> 'check' OR amount = 0) OVER () AS published
FROM amounts
