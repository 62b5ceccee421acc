WITH placed AS (
    SELECT id AS owner_id, (floor(year(birthday) / 10) * 10)::INTEGER AS birth_decade,
           abs(birth_lat) <= 180 AND abs(birth_long) <= 180 AS on_map,
           if(on_map, floor(birth_lat * 50), NULL)::INTEGER AS lat_cell,
           if(on_map, floor(birth_long * 50), NULL)::INTEGER AS long_cell
    FROM persons_with_birthplace
)
SELECT birth_decade, lat_cell, long_cell, count(DISTINCT owner_id) AS person_count,
       count(DISTINCT owner_id) FILTER (id IS NOT NULL) AS owner_count, count(id) AS house_count,
       coalesce(sum(house_price), 0)::DECIMAL(38, 0) AS total_price
FROM placed LEFT JOIN complete_houses USING (owner_id)
GROUP BY birth_decade, lat_cell, long_cell
