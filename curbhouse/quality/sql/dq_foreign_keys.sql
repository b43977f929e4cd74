WITH
-- include: quality/shared_links
SELECT table_name, column_name, parent AS parent_table, count(orphaned) AS total_rows,
       count(orphaned) - count(id) AS null_rows, count(*) FILTER (orphaned) AS violations,
       count(DISTINCT id) FILTER (orphaned) AS missing_parents,
       coalesce(parents, 0) - count(DISTINCT id) FILTER (NOT orphaned) AS unused_parents,
       if(violations > 0, 'fail', 'pass') AS status
FROM rules
LEFT JOIN links USING (table_name, column_name, parent)
LEFT JOIN (SELECT parent, count(id) AS parents FROM ids GROUP BY ALL) USING (parent)
WHERE parent IS NOT NULL AND column_name <> 'owner_id'
GROUP BY table_name, column_name, parent, parents
