WITH cells AS (
    SELECT * FROM (
        SELECT id, year, owner_id,
               COLUMNS('^(area|number_of_.*|plot_size|floor|parking_lot_owned|house_price)$')::DOUBLE
        FROM houses
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, year, owner_id))))
),
by_year AS (
    SELECT column_name, year, list_sort(list(value))[(count(*) + 1) // 2] AS of_year
    FROM cells WHERE isfinite(value) GROUP BY column_name, year
),
overall AS (
    SELECT column_name, list_sort(list(value))[(count(*) + 1) // 2] AS of_all
    FROM cells WHERE isfinite(value) GROUP BY column_name
)
SELECT id, column_name, coalesce(of_year, of_all) AS filled_value,
       if(of_year IS NULL, 'all', 'year') AS basis
FROM cells LEFT JOIN by_year USING (column_name, year) LEFT JOIN overall USING (column_name)
WHERE owner_id IS NOT NULL AND (value IS NULL OR isnan(value))
