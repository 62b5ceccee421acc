WITH cells AS (
    SELECT * FROM house_verdicts UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (id))))
)
SELECT rule, count(*) FILTER (holds) AS passed_rows, count(*) FILTER (NOT holds) AS failed_rows,
       count(id) - count(holds) AS unknown_rows
FROM unnest(['area', 'number_of_bedroom', 'number_of_bathroom', 'year', 'plot_size', 'floor',
             'is_plot_owned', 'parking_lot_owned', 'is_single_unit', 'house_price']) AS named(rule)
LEFT JOIN cells USING (rule)
GROUP BY rule
