SELECT * FROM new_target_rows
