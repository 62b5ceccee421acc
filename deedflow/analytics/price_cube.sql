SELECT year, floor, is_single_unit, count(*) AS house_count, count(DISTINCT owner_id) AS owner_count,
       sum(house_price)::DECIMAL(38, 0) AS total_price,
       sum(house_price)::DOUBLE / nullif(sum(area), 0)::DOUBLE AS price_per_area
FROM complete_houses
GROUP BY CUBE (year, floor, is_single_unit)
HAVING count(*) > 0
