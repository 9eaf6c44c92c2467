SELECT * FROM conformed_races
