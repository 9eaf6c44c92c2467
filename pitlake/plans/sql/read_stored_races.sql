SELECT * FROM raw_races
