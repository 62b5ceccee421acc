SELECT houses.* RENAME (owner_id AS person_id), full_name AS owner_full_name
FROM houses LEFT JOIN owner_names ON owner_id = person_id
WHERE owner_id IS NOT NULL
