-- The 37 checks of every scope in scopes, over checked(scope, table_name, texts).
sizes AS (
    SELECT scope, table_name, fewest, most, count(texts) AS total_rows
    FROM scopes CROSS JOIN row_ranges LEFT JOIN checked USING (scope, table_name)
    GROUP BY ALL
),
column_faults AS (
    SELECT scope, table_name, column_name, count(*) FILTER (texts[place] IS NULL) AS null_rows,
           count(*) FILTER (texts[place] IS NOT NULL AND parent_id IS NULL) AS orphan_rows
    FROM checked
    JOIN rules USING (table_name)
    LEFT JOIN (
        SELECT DISTINCT scope AS parent_scope, table_name AS parent_table, texts[1] AS parent_id
        FROM checked
    ) ON parent_scope = scope AND parent_table = parent AND parent_id = texts[place]
    GROUP BY ALL
),
key_counts AS (
    SELECT scope, table_name,
           if(table_name = 'order_lines', count(DISTINCT texts[1:2]), count(DISTINCT texts[1]))
               AS distinct_keys
    FROM checked
    GROUP BY scope, table_name
),
checks(scope, check_name, table_name, column_name, total_rows, violations) AS (
    SELECT scope, 'row_count', table_name, '*', total_rows,
           (total_rows < fewest OR total_rows > most)::BIGINT
    FROM sizes
    UNION ALL
    SELECT scope, 'not_null', table_name, column_name, total_rows, coalesce(null_rows, 0)
    FROM sizes
    JOIN rules USING (table_name)
    LEFT JOIN column_faults USING (scope, table_name, column_name)
    WHERE required
    UNION ALL
    SELECT scope, 'foreign_key', table_name, column_name, total_rows, coalesce(orphan_rows, 0)
    FROM sizes
    JOIN rules USING (table_name)
    LEFT JOIN column_faults USING (scope, table_name, column_name)
    WHERE parent IS NOT NULL AND column_name <> 'owner_id'
    UNION ALL
    SELECT scope, 'primary_key', table_name, string_agg(column_name, ',' ORDER BY place),
           total_rows, total_rows - coalesce(distinct_keys, 0)
    FROM sizes JOIN rules USING (table_name) LEFT JOIN key_counts USING (scope, table_name)
    WHERE in_key
    GROUP BY ALL
)
