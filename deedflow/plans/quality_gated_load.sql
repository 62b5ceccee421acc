WITH judged AS (
    SELECT id, concat_ws(',',
               if(v.area, NULL, 'area'),
               if(v.number_of_bedroom, NULL, 'number_of_bedroom'),
               if(v.number_of_bathroom, NULL, 'number_of_bathroom'),
               if(v.year, NULL, 'year'),
               if(v.plot_size, NULL, 'plot_size'),
               if(v.floor, NULL, 'floor'),
               if(v.is_plot_owned, NULL, 'is_plot_owned'),
               if(v.parking_lot_owned, NULL, 'parking_lot_owned'),
               if(v.is_single_unit, NULL, 'is_single_unit'),
               if(v.house_price, NULL, 'house_price'),
               if(owner_id IN (SELECT id FROM persons), NULL, 'owner_id')) AS broken_rules
    FROM complete_houses JOIN house_verdicts v USING (id)
    WHERE id NOT IN (SELECT id FROM loaded_houses)
)
SELECT id, if(broken_rules = '', 'loaded', 'quarantined') AS outcome, broken_rules FROM judged
