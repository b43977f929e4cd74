-- include: sources/shared_deliveries
-- The drops that load, as scopes, and their rows with ids in plain digits.
, delivered AS (
    SELECT drop_id AS scope, table_name,
           list(if(kind = 'id', try_cast(readable AS BIGINT)::VARCHAR, written) ORDER BY place)
               AS texts
    FROM cells
    GROUP BY drop_id, table_name, line_no
),
scopes(scope) AS (
    SELECT drop_id FROM csv_records
    EXCEPT SELECT drop_id FROM unloadable
    EXCEPT SELECT drop_id FROM data_records WHERE fields IS NULL
    EXCEPT SELECT drop_id FROM cells
        WHERE readable IS NULL AND (in_key OR (written IS NOT NULL AND kind <> 'time'))
    EXCEPT SELECT scope FROM delivered
        GROUP BY scope, table_name, texts[1], if(table_name = 'order_lines', texts[2], '')
        HAVING count(*) > 1
    EXCEPT SELECT scope FROM (
        SELECT scope, texts[9] FROM delivered WHERE table_name = 'employees' AND texts[9] NOT NULL
        EXCEPT SELECT scope, texts[1] FROM delivered WHERE table_name = 'employees'
    )
),
checked AS (SELECT * FROM delivered SEMI JOIN scopes USING (scope))
