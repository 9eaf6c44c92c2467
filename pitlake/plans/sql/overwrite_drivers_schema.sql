SELECT * FROM conformed_drivers
