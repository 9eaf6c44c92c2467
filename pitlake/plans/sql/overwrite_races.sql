SELECT DISTINCT * FROM raw_races
