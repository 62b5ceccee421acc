WITH first_reads AS (SELECT DISTINCT ON (id) * FROM house_extracts ORDER BY id, extracted_at),
latest_reads AS (SELECT DISTINCT ON (id) * FROM house_extracts ORDER BY id, extracted_at DESC),
edits AS (
    SELECT count(*) AS house_count,
           count(*) FILTER (a.extracted_at < b.extracted_at) AS reread_houses,
           count(*) FILTER (a.area IS DISTINCT FROM b.area) AS area,
           count(*) FILTER (a.number_of_bedroom IS DISTINCT FROM b.number_of_bedroom)
               AS number_of_bedroom,
           count(*) FILTER (a.number_of_bathroom IS DISTINCT FROM b.number_of_bathroom)
               AS number_of_bathroom,
           count(*) FILTER (a.year IS DISTINCT FROM b.year) AS year,
           count(*) FILTER (a.plot_size IS DISTINCT FROM b.plot_size) AS plot_size,
           count(*) FILTER (a.floor IS DISTINCT FROM b.floor) AS floor,
           count(*) FILTER (a.is_plot_owned IS DISTINCT FROM b.is_plot_owned) AS is_plot_owned,
           count(*) FILTER (a.parking_lot_owned IS DISTINCT FROM b.parking_lot_owned)
               AS parking_lot_owned,
           count(*) FILTER (a.is_single_unit IS DISTINCT FROM b.is_single_unit) AS is_single_unit,
           count(*) FILTER (a.owner_id IS DISTINCT FROM b.owner_id) AS owner_id,
           count(*) FILTER (a.house_price IS DISTINCT FROM b.house_price) AS house_price,
           count(*) FILTER (a.time_stamp IS DISTINCT FROM b.time_stamp) AS time_stamp
    FROM first_reads a JOIN latest_reads b USING (id)
)
SELECT column_name, house_count, reread_houses, edited_houses
FROM (UNPIVOT edits ON COLUMNS(* EXCLUDE (house_count, reread_houses))
      INTO NAME column_name VALUE edited_houses)
