WITH neighbours AS (
    SELECT table_name, id, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS previous
    FROM (SELECT 'persons' AS table_name, id FROM persons UNION ALL SELECT 'houses', id FROM houses)
)
SELECT table_name, previous + 1 AS gap_start, id - 1 AS gap_end, id - previous - 1 AS missing_ids
FROM neighbours
WHERE id - previous > 1
