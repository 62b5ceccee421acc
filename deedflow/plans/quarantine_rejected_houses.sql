SELECT *,
       CASE WHEN owner_id IS NULL THEN 'no_owner'
            WHEN id NOT IN (SELECT id FROM complete_houses) THEN 'incomplete'
            ELSE 'price_overflow' END AS reason,
       concat_ws(',',
           if(area IS NULL, 'area', NULL),
           if(coalesce(isnan(number_of_bedroom), true), 'number_of_bedroom', NULL),
           if(coalesce(isnan(number_of_bathroom), true), 'number_of_bathroom', NULL),
           if(year IS NULL, 'year', NULL),
           if(plot_size IS NULL, 'plot_size', NULL),
           if(floor IS NULL, 'floor', NULL),
           if(is_plot_owned IS NULL, 'is_plot_owned', NULL),
           if(parking_lot_owned IS NULL, 'parking_lot_owned', NULL),
           if(is_single_unit IS NULL, 'is_single_unit', NULL),
           if(owner_id IS NULL, 'owner_id', NULL),
           if(house_price IS NULL, 'house_price', NULL),
           if(time_stamp IS NULL, 'time_stamp', NULL)) AS missing_columns
FROM houses ANTI JOIN loadable_houses USING (id)
