SELECT season, round, raceName, title_case(raceName) AS race_name FROM raw_races
