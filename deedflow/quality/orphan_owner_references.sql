SELECT table_name, owner_id, count(*) AS row_count,
       min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM (
    SELECT 'houses' AS table_name, owner_id, time_stamp FROM houses
    UNION ALL SELECT 'house_batches', owner_id, time_stamp FROM house_batches
    UNION ALL SELECT 'loaded_houses', person_id, time_stamp FROM loaded_houses
)
WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM persons)
GROUP BY ALL
