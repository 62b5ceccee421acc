WITH differences AS (
    SELECT id, concat_ws(',',
               if(bool_or(s.area <> t.area), 'area', NULL),
               if(bool_or(s.number_of_bedroom <> t.number_of_bedroom), 'number_of_bedroom', NULL),
               if(bool_or(s.number_of_bathroom <> t.number_of_bathroom), 'number_of_bathroom', NULL),
               if(bool_or(s.year <> t.year), 'year', NULL),
               if(bool_or(s.plot_size <> t.plot_size), 'plot_size', NULL),
               if(bool_or(s.floor <> t.floor), 'floor', NULL),
               if(bool_or(s.is_plot_owned <> t.is_plot_owned), 'is_plot_owned', NULL),
               if(bool_or(s.parking_lot_owned <> t.parking_lot_owned), 'parking_lot_owned', NULL),
               if(bool_or(s.is_single_unit <> t.is_single_unit), 'is_single_unit', NULL),
               if(bool_or(s.house_price <> t.house_price), 'house_price', NULL),
               if(bool_or(s.person_id <> t.person_id), 'person_id', NULL),
               if(bool_or(s.owner_full_name <> t.owner_full_name), 'owner_full_name', NULL),
               if(bool_or(s.time_stamp <> t.time_stamp), 'time_stamp', NULL)) AS differing
    FROM houses_in_target_form s JOIN loaded_houses t USING (id)
    GROUP BY id
),
stored AS (SELECT id, count(*) AS copies FROM loaded_houses GROUP BY id)
SELECT id,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN id NOT IN (SELECT id FROM houses) THEN 'extra'
            WHEN differing IS NULL THEN 'unloadable'
            WHEN differing <> '' THEN 'different'
            WHEN copies > 1 THEN 'repeated' END AS status,
       coalesce(copies, 0) AS target_copies, coalesce(differing, '') AS differing_columns
FROM loadable_houses FULL JOIN stored USING (id) LEFT JOIN differences USING (id)
WHERE differing IS DISTINCT FROM '' OR copies > 1
