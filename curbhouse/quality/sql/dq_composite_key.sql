WITH report AS (
    -- include: quality/dq_report
)
SELECT * FROM report WHERE check_name = 'primary_key' AND table_name = 'order_lines'
