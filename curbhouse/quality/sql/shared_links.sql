-- include: quality/shared_table_rows
-- The distinct ids of each table, and every value of a foreign key with whether it is known.
, ids AS (SELECT DISTINCT table_name AS parent, texts[1] AS id, true AS known FROM table_rows),
links AS (
    SELECT table_name, column_name, parent, id, known IS NULL AND id IS NOT NULL AS orphaned
    FROM (
        SELECT table_name, column_name, parent, texts[place] AS id
        FROM table_rows JOIN rules USING (table_name)
        WHERE parent IS NOT NULL
    ) LEFT JOIN ids USING (parent, id)
)
