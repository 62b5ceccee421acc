SELECT id, owner_id AS person_id, if(full_name IS NULL, 'waiting', 'matched') AS status,
       full_name AS owner_full_name
FROM complete_houses LEFT JOIN owner_names ON owner_id = person_id
