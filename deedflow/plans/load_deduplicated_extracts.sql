SELECT id, area,
       coalesce(TRY_CAST(number_of_bedroom AS FLOAT), sign(number_of_bedroom) * 'inf'::FLOAT)
           AS number_of_bedroom,
       coalesce(TRY_CAST(number_of_bathroom AS FLOAT), sign(number_of_bathroom) * 'inf'::FLOAT)
           AS number_of_bathroom,
       year, plot_size, floor, is_plot_owned, parking_lot_owned, is_single_unit,
       house_price::INTEGER AS house_price, owner_id AS person_id,
       coalesce(full_name, '') AS owner_full_name, date_trunc('second', time_stamp) AS time_stamp
FROM complete_extracts LEFT JOIN owner_names ON owner_id = person_id
WHERE house_price BETWEEN -2147483648 AND 2147483647 AND id NOT IN (SELECT id FROM loaded_houses)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
