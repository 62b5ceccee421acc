SELECT id, rule
FROM (
    SELECT id, regexp_matches(f_name, '[^ ]') AS f_name, regexp_matches(l_name, '[^ ]') AS l_name,
           regexp_full_match(national_code, '[0-9]{10}') AS national_code,
           birthday BETWEEN DATE '1950-01-01' AND DATE '2000-12-31' AS birthday,
           birth_lat BETWEEN 35.6 AND 35.8 AND birth_long BETWEEN 51.24 AND 51.5 AS place_of_birth
    FROM persons_with_birthplace
) UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (id))))
WHERE holds IS NOT TRUE
