SELECT id, f_name AS first_name, l_name AS last_name, concat_ws(' ', f_name, l_name) AS full_name,
       national_code, birth_lat, birth_long, birthday, time_stamp
FROM persons_with_birthplace
