SELECT season, round, raceName, date, circuitId FROM raw_races
