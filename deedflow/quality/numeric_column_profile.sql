WITH cells AS (
    SELECT * FROM (
        SELECT COLUMNS('^(area|number_of_.*|plot_size|floor|parking_lot_owned|house_price)$')::DOUBLE
        FROM houses
    ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
)
SELECT column_name, count(value) AS value_count,
       if(column_name = 'house_price', (SELECT count(DISTINCT house_price) FROM houses),
          count(DISTINCT value)) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       median(value) AS median_value, stddev_pop(value) AS stddev_value
FROM unnest(['area', 'number_of_bedroom', 'number_of_bathroom', 'plot_size', 'floor',
             'parking_lot_owned', 'house_price']) AS named(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
