WITH source AS (
    SELECT id - (id % 1000 + 1000) % 1000 AS range_start, count(*) AS houses,
           sum(house_price) AS price, list_sort(list([id, owner_id, house_price])) AS triples
    FROM loadable_houses GROUP BY range_start
),
target AS (
    SELECT id - (id % 1000 + 1000) % 1000 AS range_start, count(*) AS houses,
           count(DISTINCT id) AS ids, sum(house_price) AS price,
           list_sort(list([id, person_id, house_price])) AS triples
    FROM loaded_houses GROUP BY range_start
)
SELECT range_start, coalesce(source.houses, 0) AS source_rows,
       coalesce(target.houses, 0) AS target_rows, coalesce(ids, 0) AS target_ids,
       coalesce(source.price, 0)::DECIMAL(38, 0) AS source_price,
       coalesce(target.price, 0)::DECIMAL(38, 0) AS target_price,
       source.triples IS NOT DISTINCT FROM target.triples AS matches
FROM source FULL JOIN target USING (range_start)
