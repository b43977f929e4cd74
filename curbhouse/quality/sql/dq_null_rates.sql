WITH
-- include: sources/shared_deliveries
, counts AS (
    SELECT drop_id, table_name, column_name, count(line_no) AS total_rows,
           count(line_no) - count(written) AS violations
    FROM bindings LEFT JOIN cells USING (drop_id, table_name, column_name)
    WHERE bindings.required
    GROUP BY ALL
)
SELECT *, violations / nullif(total_rows, 0) AS violation_rate,
       printf('%.1f%%', round_even(violations * 1000 / nullif(total_rows, 0), 0) / 10) AS rate_text,
       CASE WHEN total_rows = 0 THEN 'skipped' WHEN violations > 0 THEN 'fail' ELSE 'pass' END
           AS status
FROM counts
