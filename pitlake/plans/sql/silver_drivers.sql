SELECT driver_id, date_of_birth, nationality, driver_name FROM conformed_drivers
