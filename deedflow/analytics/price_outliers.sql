WITH priced AS (
    SELECT id, year, house_price::DOUBLE / area AS unit_price FROM houses
    WHERE area > 0 AND year IS NOT NULL AND house_price IS NOT NULL
),
quartiles AS (
    SELECT year, list_sort(list(unit_price))[(count(*) + 3) // 4] AS q1,
           list_sort(list(unit_price))[(3 * count(*) + 3) // 4] AS q3
    FROM priced GROUP BY year
)
SELECT id, year, unit_price, q1, q3, if(unit_price < q1, 'low', 'high') AS side
FROM priced JOIN quartiles USING (year)
WHERE unit_price < q1 - 1.5 * (q3 - q1) OR unit_price > q3 + 1.5 * (q3 - q1)
