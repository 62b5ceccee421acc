WITH cells AS (
    SELECT 'persons' AS table_name, *
    FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM persons)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'houses', *
    FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM houses)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
judged AS (
    SELECT *, column_name LIKE 'number_of_%' AND text IN ('nan', '-nan') AS is_nan,
           count(*) FILTER (text IS NULL OR is_nan) OVER (PARTITION BY table_name, row_id) AS gaps
    FROM cells
),
named AS (
    SELECT 'persons' AS table_name, column_name FROM (DESCRIBE persons)
    UNION ALL SELECT 'houses', column_name FROM (DESCRIBE houses)
)
SELECT table_name, column_name, count(row_id) AS row_count,
       count(row_id) - count(text) AS null_rows, count(*) FILTER (is_nan) AS nan_rows,
       count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
       count(*) FILTER ((text IS NULL OR is_nan) AND gaps = 1) AS sole_gap_rows
FROM named LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name
