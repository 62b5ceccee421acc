SELECT id, min(id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM houses
WHERE time_stamp IS NOT NULL
WINDOW alike AS (
    PARTITION BY area, number_of_bedroom, number_of_bathroom, year, plot_size, floor, is_plot_owned,
                 parking_lot_owned, is_single_unit, owner_id, house_price, time_stamp
)
QUALIFY id > first_id
