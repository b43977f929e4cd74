-- include: sources/shared_rules
-- The delivered files, their headers and data records, and one cell per record and column.
, files AS (SELECT * FROM (SELECT DISTINCT drop_id FROM csv_records), row_ranges),
parsed AS (
    SELECT drop_id, table_name, line_no,
           CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] END AS fields
    FROM csv_records JOIN row_ranges USING (table_name)
    WHERE csv_text <> ''
),
file_headers AS (SELECT drop_id, table_name, fields AS header FROM parsed WHERE line_no = 1),
data_records AS (SELECT * FROM parsed WHERE line_no <> 1),
bindings AS (
    SELECT drop_id, rules.*,
           len(header) + 1 - list_position(list_reverse(header), column_name) AS found_at
    FROM files JOIN rules USING (table_name) LEFT JOIN file_headers USING (drop_id, table_name)
),
unloadable AS (SELECT * FROM bindings WHERE found_at IS NULL AND column_name <> 'quantity'),
cells AS (
    SELECT bindings.*, line_no,
           if(found_at IS NULL AND column_name = 'quantity', '1', nullif(fields[found_at], ''))
               AS written,
           CASE WHEN CASE kind
               WHEN 'id' THEN written SIMILAR TO '-?\d+' AND try_cast(written AS BIGINT) NOT NULL
               WHEN 'integer' THEN written SIMILAR TO '-?\d+' AND try_cast(written AS INT) NOT NULL
               WHEN 'price' THEN written SIMILAR TO '-?\d{1,4}(\.\d\d?)?'
               WHEN 'date' THEN written SIMILAR TO '\d{4}-\d\d-\d\d' AND written >= '0001'
                                AND try_cast(written AS DATE) NOT NULL
               WHEN 'time' THEN written SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
               ELSE true
           END THEN written END AS readable
    FROM data_records JOIN bindings USING (drop_id, table_name)
    WHERE fields IS NOT NULL
),
loadable_rows AS (
    SELECT drop_id, table_name, line_no, list(written ORDER BY place) AS written,
           list(readable ORDER BY place) AS readable, list(found_at ORDER BY place) AS found_at
    FROM cells ANTI JOIN unloadable USING (drop_id, table_name)
    GROUP BY ALL
)
