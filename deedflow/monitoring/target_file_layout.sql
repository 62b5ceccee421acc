WITH ranges AS (
    SELECT file_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
    FROM loaded_house_files GROUP BY file_id
)
SELECT *, (SELECT count(*) - 1 FROM ranges other
           WHERE other.min_id <= own.max_id AND own.min_id <= other.max_id) AS overlapping_files
FROM ranges own
