SELECT * EXCLUDE (check_name) FROM offending_values WHERE check_name = 'accepted_values'
