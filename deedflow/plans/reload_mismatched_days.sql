WITH source AS (
    SELECT time_stamp::DATE AS day, count(*) AS houses, sum(house_price) AS price,
           list_sort(list([id, owner_id, house_price])) AS triples
    FROM loadable_houses GROUP BY day
),
target AS (
    SELECT time_stamp::DATE AS day, count(*) AS houses,
           list_sort(list([id, person_id, house_price])) AS triples
    FROM loaded_houses GROUP BY day
)
SELECT day, source.triples IS DISTINCT FROM target.triples AS reloaded,
       coalesce(target.houses, 0) AS rows_before, coalesce(source.houses, 0) AS rows_after,
       coalesce(price, 0)::DECIMAL(38, 0) AS price_after
FROM source FULL JOIN target USING (day)
