WITH ordered AS (
    SELECT id, is_loaded, count(*) FILTER (is_loaded) OVER (ORDER BY id) AS loaded_so_far
    FROM (SELECT id, id IN (SELECT id FROM loaded_houses) AS is_loaded FROM loadable_houses)
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS house_count,
       count(*) FILTER (id < (SELECT max(id) FROM loaded_houses)) AS below_mark
FROM ordered
WHERE NOT is_loaded
GROUP BY loaded_so_far
