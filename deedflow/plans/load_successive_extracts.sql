WITH runs AS (SELECT DISTINCT extracted_at FROM house_extracts),
judged AS (
    SELECT extracted_at, house_price BETWEEN -2147483648 AND 2147483647 AS fits,
           id NOT IN (SELECT id FROM loaded_houses) AND NOT EXISTS (
               SELECT 1 FROM complete_extracts earlier
               WHERE earlier.id = e.id AND earlier.extracted_at < e.extracted_at
                 AND earlier.house_price BETWEEN -2147483648 AND 2147483647
           ) AS is_new
    FROM complete_extracts e
),
counted AS (
    SELECT extracted_at, count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (NOT is_new) AS old_rows, count(is_new) AS total_rows,
           count(*) FILTER (is_new AND fits) AS appended_rows
    FROM runs LEFT JOIN judged USING (extracted_at)
    GROUP BY extracted_at
)
SELECT extracted_at,
       ((SELECT count(DISTINCT id) FROM loaded_houses)
        + sum(appended_rows) OVER (ORDER BY extracted_at) - appended_rows)::BIGINT AS target_ids,
       new_rows, old_rows, total_rows, appended_rows
FROM counted
