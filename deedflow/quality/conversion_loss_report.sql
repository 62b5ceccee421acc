WITH cells AS (
    SELECT * FROM (
        SELECT id,
               TRY_CAST(number_of_bedroom AS FLOAT)::DOUBLE IS DISTINCT FROM number_of_bedroom
                   AS number_of_bedroom,
               TRY_CAST(number_of_bathroom AS FLOAT)::DOUBLE IS DISTINCT FROM number_of_bathroom
                   AS number_of_bathroom,
               house_price NOT BETWEEN -2147483648 AND 2147483647 AS house_price,
               epoch_us(time_stamp) % 1000000 <> 0 AS time_stamp,
               owner_id NOT IN (SELECT id FROM persons) AS owner_full_name
        FROM complete_houses
    ) UNPIVOT (is_affected FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT column_name, count(id) AS checked_rows, count(*) FILTER (is_affected) AS affected_rows,
       min(id) FILTER (is_affected) AS first_id
FROM unnest(['number_of_bedroom', 'number_of_bathroom', 'house_price', 'time_stamp',
             'owner_full_name']) AS named(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
