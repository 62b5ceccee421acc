-- Terms that the SQL definitions of several queries use.
WITH complete_houses AS (
    SELECT * FROM houses
    WHERE COLUMNS(*) IS NOT NULL
      AND NOT isnan(number_of_bedroom) AND NOT isnan(number_of_bathroom)
),
loadable_houses AS (
    SELECT * FROM complete_houses WHERE house_price BETWEEN -2147483648 AND 2147483647
),
complete_extracts AS (
    SELECT DISTINCT * FROM house_extracts
    WHERE COLUMNS(*) IS NOT NULL
      AND NOT isnan(number_of_bedroom) AND NOT isnan(number_of_bathroom)
),
owner_names AS (
    SELECT id AS person_id, concat_ws(' ', f_name, l_name) AS full_name FROM persons
),
houses_in_target_form AS (
    SELECT id, area,
           coalesce(TRY_CAST(number_of_bedroom AS FLOAT), sign(number_of_bedroom) * 'inf'::FLOAT)
               AS number_of_bedroom,
           coalesce(TRY_CAST(number_of_bathroom AS FLOAT), sign(number_of_bathroom) * 'inf'::FLOAT)
               AS number_of_bathroom,
           year, plot_size, floor, is_plot_owned, parking_lot_owned, is_single_unit,
           TRY_CAST(house_price AS INTEGER) AS house_price, owner_id AS person_id,
           coalesce(full_name, '') AS owner_full_name,
           date_trunc('second', time_stamp) AS time_stamp
    FROM loadable_houses LEFT JOIN owner_names ON owner_id = person_id
),
new_target_rows AS (
    SELECT * FROM houses_in_target_form ANTI JOIN loaded_houses USING (id)
),
-- DuckDB also takes NaN, Infinity and trailing commas for JSON, so these are looked for separately.
birthplace_members AS (
    SELECT persons.id, member.key,
           arg_max_null(CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             THEN TRY_CAST(member.value::VARCHAR AS DOUBLE) END, member.id) AS number
    FROM persons, json_each(CASE WHEN json_valid(place_of_birth) AND NOT regexp_matches(
             regexp_replace(place_of_birth, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
         ) THEN place_of_birth END) AS member
    GROUP BY persons.id, member.key
),
persons_with_birthplace AS (
    SELECT persons.*, lat.number AS birth_lat, lon.number AS birth_long
    FROM persons
    LEFT JOIN birthplace_members lat ON lat.id = persons.id AND lat.key = 'lat'
    LEFT JOIN birthplace_members lon ON lon.id = persons.id AND lon.key = 'long'
),
-- Per house and rule whether it is kept; null if a column that the rule mentions has a gap.
house_verdicts AS (
    SELECT id,
           area BETWEEN 60 AND 200 AS area,
           nullif(number_of_bedroom, 'nan'::DOUBLE) IN (1, 2, 3, 4) AS number_of_bedroom,
           nullif(number_of_bathroom, 'nan'::DOUBLE) IN (1, 1.5, 2, 2.5) AS number_of_bathroom,
           CASE WHEN h.year IS NOT NULL AND time_stamp IS NOT NULL
                THEN regexp_full_match(h.year, '[0-9]{4}')
                     AND TRY_CAST(h.year AS INTEGER) BETWEEN 2000 AND year(time_stamp) END AS year,
           plot_size BETWEEN 0 AND 60 AS plot_size,
           floor BETWEEN 0 AND 10 AS floor,
           CASE WHEN h.is_plot_owned IS NOT NULL AND h.plot_size IS NOT NULL AND h.floor IS NOT NULL
                THEN NOT h.is_plot_owned OR (h.plot_size <> 0 AND h.floor IN (0, 1))
           END AS is_plot_owned,
           parking_lot_owned BETWEEN 0 AND 5 AS parking_lot_owned,
           CASE WHEN h.is_single_unit IS NOT NULL AND h.floor IS NOT NULL
                THEN NOT h.is_single_unit OR h.floor IN (0, 1) END AS is_single_unit,
           house_price BETWEEN 70 * h.area::BIGINT AND 180 * h.area::BIGINT AS house_price
    FROM houses h
)
