SELECT person_id, owner_full_name AS old_name, full_name AS new_name, count(*) AS updated_rows
FROM loaded_houses JOIN owner_names USING (person_id)
WHERE owner_full_name <> full_name
GROUP BY ALL
