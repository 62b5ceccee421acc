WITH judged AS (
    SELECT time_stamp::DATE AS day,
           CASE WHEN owner_id IS NULL THEN 'no owner'
                WHEN id NOT IN (SELECT id FROM complete_houses) THEN 'incomplete'
                WHEN id IN (SELECT id FROM loaded_houses) THEN 'loaded'
                ELSE 'pending' END AS fate
    FROM houses
)
SELECT day, count(*) AS source_rows, count(*) FILTER (fate = 'no owner') AS no_owner_rows,
       count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       count(*) FILTER (fate = 'pending') AS pending_rows,
       if(day IS NULL, NULL, sum(pending_rows) OVER (ORDER BY day NULLS LAST))::BIGINT
           AS pending_so_far
FROM judged
GROUP BY day
