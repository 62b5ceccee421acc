WITH cells AS (
    SELECT * FROM (
        SELECT id IN (SELECT id FROM loaded_houses) AS is_loaded,
               COLUMNS('^(area|year|plot_size|floor|is_.*|parking_lot_owned)$')::VARCHAR,
               if(number_of_bedroom = 0, '0', number_of_bedroom::VARCHAR) AS number_of_bedroom,
               if(number_of_bathroom = 0, '0', number_of_bathroom::VARCHAR) AS number_of_bathroom
        FROM complete_houses
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (is_loaded))))
),
shares AS (
    SELECT column_name, count(*) FILTER (is_loaded) AS loaded,
           count(*) FILTER (NOT is_loaded) AS pending,
           loaded / nullif(sum(loaded) OVER (PARTITION BY column_name), 0) AS loaded_share,
           pending / nullif(sum(pending) OVER (PARTITION BY column_name), 0) AS pending_share
    FROM cells GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(loaded), 0)::BIGINT AS loaded_rows,
       coalesce(sum(pending), 0)::BIGINT AS pending_rows,
       sum(abs(loaded_share - pending_share)) / 2 AS distance,
       count(*) FILTER (loaded = 0) AS unseen_values
FROM unnest(['area', 'number_of_bedroom', 'number_of_bathroom', 'year', 'plot_size', 'floor',
             'is_plot_owned', 'parking_lot_owned', 'is_single_unit']) AS named(column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
