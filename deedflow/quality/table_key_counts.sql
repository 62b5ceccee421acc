WITH keys AS (
    SELECT 'persons' AS table_name, count(*) AS copies, count(DISTINCT t) AS versions
    FROM persons t GROUP BY id
    UNION ALL SELECT 'houses', count(*), count(DISTINCT t) FROM houses t GROUP BY id
    UNION ALL SELECT 'loaded_houses', count(*), count(DISTINCT t) FROM loaded_houses t GROUP BY id
    UNION ALL SELECT 'house_extracts', count(*), count(DISTINCT t) FROM house_extracts t GROUP BY id
    UNION ALL SELECT 'person_batches', count(*), count(DISTINCT t)
    FROM person_batches t GROUP BY batch_id, row_no
    UNION ALL SELECT 'house_batches', count(*), count(DISTINCT t)
    FROM house_batches t GROUP BY batch_id, row_no
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(versions), 0)::BIGINT AS distinct_rows
FROM unnest(['persons', 'houses', 'loaded_houses', 'house_extracts', 'person_batches',
             'house_batches']) AS named(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
