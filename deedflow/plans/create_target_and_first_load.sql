SELECT * FROM houses_in_target_form
